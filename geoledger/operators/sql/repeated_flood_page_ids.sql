-- Flood pages whose ordered object ids repeat a lower-numbered page of the same extract.
WITH id_field AS (
  SELECT extract_id, json_extract_string(metadata_json, '$.objectIdField') AS field
  FROM flood_layers WHERE json_valid(metadata_json)),
ids AS (
  SELECT f.extract_id, f.page, f.position,
         CASE WHEN CASE WHEN json_valid(f.properties_json) THEN json_type(f.properties_json) = 'OBJECT' ELSE false END
              THEN json_extract_string(f.properties_json, '$."' || l.field || '"') END AS id
  FROM flood_features f LEFT JOIN id_field l ON f.extract_id = l.extract_id),
pages AS (
  SELECT extract_id, page, sha256(string_agg(coalesce(id, 'None'), chr(0) ORDER BY position)) AS fingerprint
  FROM ids GROUP BY extract_id, page),
firsts AS (
  SELECT extract_id, fingerprint, min(page) AS first_page FROM pages GROUP BY extract_id, fingerprint)
SELECT p.extract_id, CAST(p.page AS INTEGER) AS page, CAST(f.first_page AS INTEGER) AS first_page, p.fingerprint
FROM pages p JOIN firsts f ON p.extract_id = f.extract_id AND p.fingerprint = f.fingerprint
WHERE p.page > f.first_page
