-- The entries of saved documents that have both coordinates.
-- uses: flatten_layout_documents
SELECT plan_id, time_period, entry_no, centroid_lat, centroid_lon
FROM flatten_layout_documents
WHERE centroid_lat IS NOT NULL AND centroid_lon IS NOT NULL
