-- Records received per extract of both API sources against the total each source declared.
WITH record_counts AS (
  SELECT extract_id, count(*) AS received FROM api_records GROUP BY extract_id),
project_declared AS (
  SELECT extract_id, min(CASE WHEN requested_page = 1 THEN pagination.totalCount END) AS declared
  FROM api_pages GROUP BY extract_id),
feature_counts AS (
  SELECT extract_id, count(*) AS received FROM flood_features GROUP BY extract_id),
flood_declared AS (
  SELECT extract_id, max(total_count) AS declared FROM flood_pages GROUP BY extract_id),
totals AS (
  SELECT 'project' AS source, coalesce(d.extract_id, r.extract_id) AS extract_id, d.declared,
         coalesce(r.received, 0) AS received
  FROM project_declared d FULL OUTER JOIN record_counts r ON d.extract_id = r.extract_id
  UNION ALL
  SELECT 'flood', coalesce(d.extract_id, r.extract_id), d.declared, coalesce(r.received, 0)
  FROM flood_declared d FULL OUTER JOIN feature_counts r ON d.extract_id = r.extract_id)
SELECT source, extract_id, CAST(declared AS BIGINT) AS declared, CAST(received AS BIGINT) AS received,
       coalesce(declared = received, false) AS matches
FROM totals
