-- Landed project records and flood features whose raw JSON cannot serve as a record.
-- One leading byte-order mark is ignored. DuckDB accepts a comma before a closing bracket,
-- which JSON does not allow, so texts with one (outside strings) are counted as invalid.
WITH recs AS (
  SELECT extract_id, page_file, position,
         CASE WHEN starts_with(record_json, chr(65279)) THEN substr(record_json, 2) ELSE record_json END AS t
  FROM api_records),
feats AS (
  SELECT extract_id, page_file, position,
         CASE WHEN starts_with(properties_json, chr(65279)) THEN substr(properties_json, 2)
              ELSE properties_json END AS p,
         CASE WHEN starts_with(geometry_json, chr(65279)) THEN substr(geometry_json, 2)
              ELSE geometry_json END AS g
  FROM flood_features),
checked AS (
  SELECT extract_id, page_file, position, t,
         CASE WHEN json_valid(t)
              THEN NOT regexp_matches(regexp_replace(t, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[}\]]')
              ELSE false END AS valid
  FROM recs),
checked_features AS (
  SELECT extract_id, page_file, position, g,
         CASE WHEN json_valid(p)
              THEN NOT regexp_matches(regexp_replace(p, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[}\]]')
              ELSE false END AS p_valid,
         CASE WHEN json_valid(g)
              THEN NOT regexp_matches(regexp_replace(g, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[}\]]')
              ELSE false END AS g_valid
  FROM feats)
SELECT 'project' AS source, extract_id, page_file, CAST(position AS INTEGER) AS position,
       CASE WHEN valid THEN 'not_an_object' ELSE 'invalid_json' END AS violation
FROM checked WHERE NOT (CASE WHEN valid THEN json_type(t) = 'OBJECT' ELSE false END)
UNION ALL
SELECT 'flood', extract_id, page_file, CAST(position AS INTEGER), 'invalid_json'
FROM checked_features WHERE NOT p_valid OR (g IS NOT NULL AND NOT g_valid)
