-- Project pages whose ordered contract ids repeat a lower-numbered page of the same extract.
WITH ids AS (
  SELECT extract_id, page, position,
         CASE WHEN CASE WHEN json_valid(record_json) THEN json_type(record_json) = 'OBJECT' ELSE false END
              THEN json_extract_string(record_json, '$.contractId') END AS id
  FROM api_records),
pages AS (
  SELECT extract_id, page, sha256(string_agg(coalesce(id, 'None'), chr(0) ORDER BY position)) AS fingerprint
  FROM ids GROUP BY extract_id, page),
firsts AS (
  SELECT extract_id, fingerprint, min(page) AS first_page FROM pages GROUP BY extract_id, fingerprint)
SELECT p.extract_id, CAST(p.page AS INTEGER) AS page, CAST(f.first_page AS INTEGER) AS first_page, p.fingerprint
FROM pages p JOIN firsts f ON p.extract_id = f.extract_id AND p.fingerprint = f.fingerprint
WHERE p.page > f.first_page
