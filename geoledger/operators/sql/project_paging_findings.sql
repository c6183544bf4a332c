-- Project pages breaking the paging contract; page 1's echo gives the total and page count.
WITH pages AS (
  SELECT extract_id, page_file, requested_page, requested_limit, pagination IS NULL AS no_pagination,
         pagination.page AS echo_page, pagination."limit" AS echo_limit,
         pagination.totalCount AS total, pagination.totalPages AS total_pages
  FROM api_pages),
first AS (
  SELECT extract_id, min(total) AS t1, min(total_pages) AS p1 FROM pages WHERE requested_page = 1 GROUP BY extract_id),
counts AS (
  SELECT extract_id, page_file, count(*) AS n FROM api_records GROUP BY extract_id, page_file),
checked AS (
  SELECT p.*, f.t1, f.p1, coalesce(c.n, 0) AS n
  FROM pages p LEFT JOIN first f ON p.extract_id = f.extract_id
  LEFT JOIN counts c ON p.extract_id = c.extract_id AND p.page_file = c.page_file),
findings AS (
  SELECT extract_id, requested_page AS page, 'no_pagination' AS violation FROM checked WHERE no_pagination
  UNION ALL SELECT extract_id, requested_page, 'page_echo' FROM checked
            WHERE echo_page IS NULL OR echo_page <> requested_page
  UNION ALL SELECT extract_id, requested_page, 'limit_echo' FROM checked
            WHERE echo_limit IS NULL OR echo_limit <> requested_limit
  UNION ALL SELECT extract_id, requested_page, 'bad_total' FROM checked
            WHERE requested_page = 1 AND (total IS NULL OR total <= 0)
  UNION ALL SELECT extract_id, requested_page, 'page_count' FROM checked
            WHERE requested_page = 1 AND (total_pages IS NULL OR requested_limit IS NULL OR requested_limit = 0
                  OR total IS NULL OR total_pages <> ceil(total / requested_limit))
  UNION ALL SELECT extract_id, requested_page, 'total_changed' FROM checked
            WHERE requested_page <> 1 AND (total IS NULL OR t1 IS NULL OR total <> t1
                  OR total_pages IS NULL OR p1 IS NULL OR total_pages <> p1)
  UNION ALL SELECT extract_id, requested_page, 'empty_page' FROM checked WHERE n = 0
  UNION ALL SELECT extract_id, requested_page, 'extra_page' FROM checked WHERE requested_page > p1
  UNION ALL SELECT extract_id, requested_page, 'over_cap' FROM checked WHERE requested_page > 10000
  UNION ALL SELECT e.extract_id, s.page, 'missing_page'
            FROM (SELECT DISTINCT extract_id, p1 FROM checked WHERE p1 >= 1) e,
                 LATERAL (SELECT unnest(range(1, e.p1 + 1)) AS page) s
            WHERE NOT EXISTS (SELECT 1 FROM pages p WHERE p.extract_id = e.extract_id AND p.requested_page = s.page)
  UNION ALL SELECT DISTINCT extract_id, 1, 'missing_page' FROM pages
            WHERE extract_id NOT IN (SELECT extract_id FROM first))
SELECT DISTINCT extract_id, CAST(page AS INTEGER) AS page, violation FROM findings
