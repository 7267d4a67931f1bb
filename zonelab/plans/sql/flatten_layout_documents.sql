-- uses: parsed_documents
SELECT plan_id, time_period, generate_subscripts(doc.centroids, 1) - 1 AS entry_no,
       doc.era AS era, doc.k AS k, unnest(doc.centroids, recursive := true)
FROM parsed_documents
