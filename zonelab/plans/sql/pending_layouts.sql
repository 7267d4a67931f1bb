-- uses: parsed_documents
SELECT plan_id, time_period,
       CASE WHEN saved.plan_id IS NULL THEN 'missing'
            WHEN doc IS NULL THEN 'unreadable'
            WHEN doc.k = 20 THEN 'reuse'
            ELSE 'other_k' END AS status,
       doc.k AS saved_k
FROM (SELECT DISTINCT plan_id, unnest(['AM_PEAK', 'MIDDAY', 'PM_PEAK', 'NIGHT']) AS time_period
      FROM layout_documents)
LEFT JOIN parsed_documents saved USING (plan_id, time_period)
