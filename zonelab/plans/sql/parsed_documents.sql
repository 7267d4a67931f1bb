-- Every saved document with its parsed body, which is null unless it is one JSON object.
SELECT plan_id, time_period,
       CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN from_json(body, '{
           "era": "VARCHAR", "k": "BIGINT",
           "centroids": [{"cluster_id": "BIGINT", "centroid_lat": "DOUBLE",
                          "centroid_lon": "DOUBLE", "trip_count": "BIGINT"}]}') END AS doc
FROM layout_documents
