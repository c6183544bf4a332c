-- Flood pages breaking the layer's paging contract; the lowest landed page gives total and size.
WITH first AS (
  SELECT extract_id, page_file AS first_file, total_count AS t, requested_count AS s FROM flood_pages
  QUALIFY row_number() OVER (PARTITION BY extract_id ORDER BY requested_page, page_file) = 1),
counts AS (
  SELECT extract_id, page_file, count(*) AS n FROM flood_features GROUP BY extract_id, page_file),
checked AS (
  SELECT p.*, f.first_file, f.t, f.s, CASE WHEN f.s IS NULL OR f.s = 0 THEN NULL ELSE ceil(f.t / f.s) END AS pn,
         coalesce(c.n, 0) AS n
  FROM flood_pages p LEFT JOIN first f ON p.extract_id = f.extract_id
  LEFT JOIN counts c ON p.extract_id = c.extract_id AND p.page_file = c.page_file),
findings AS (
  SELECT extract_id, requested_page AS page, 'total_changed' AS violation FROM checked
    WHERE page_file <> first_file AND (total_count IS DISTINCT FROM t OR requested_count IS DISTINCT FROM s)
  UNION ALL SELECT extract_id, requested_page, 'offset' FROM checked
    WHERE result_offset IS NULL OR s IS NULL OR result_offset <> (requested_page - 1) * s
  UNION ALL SELECT extract_id, requested_page, 'not_feature_collection' FROM checked
    WHERE doc_type IS NULL OR doc_type <> 'FeatureCollection'
  UNION ALL SELECT extract_id, requested_page, 'empty_page' FROM checked WHERE n = 0
  UNION ALL SELECT extract_id, requested_page, 'oversized_page' FROM checked WHERE n > s
  UNION ALL SELECT extract_id, requested_page, 'extra_page' FROM checked WHERE requested_page > pn
  UNION ALL SELECT extract_id, requested_page, 'over_cap' FROM checked WHERE requested_page > 10000
  UNION ALL SELECT extract_id, 0, 'bad_total' FROM first WHERE t IS NULL OR t <= 0
  UNION ALL SELECT e.extract_id, sq.page, 'missing_page'
            FROM (SELECT DISTINCT extract_id, pn FROM checked WHERE pn >= 1) e,
                 LATERAL (SELECT unnest(range(1, CAST(e.pn AS BIGINT) + 1)) AS page) sq
            WHERE NOT EXISTS (SELECT 1 FROM flood_pages p WHERE p.extract_id = e.extract_id
                              AND p.requested_page = sq.page))
SELECT DISTINCT extract_id, CAST(page AS INTEGER) AS page, violation FROM findings
