-- uses: heat_layers
SELECT * FROM heat_layers
