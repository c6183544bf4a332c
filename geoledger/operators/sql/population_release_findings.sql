-- Population release elements breaking the release contract (minimum rows: 40,000).
WITH elements AS (
  SELECT position, key, "values",
         CASE WHEN key[1] IS NULL THEN NULL
              WHEN length(trim(key[1], ' ')) BETWEEN 1 AND 9 THEN lpad(trim(key[1], ' '), 10, '0')
              ELSE trim(key[1], ' ') END AS code
  FROM population_stats),
repeated AS (
  SELECT code FROM elements WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1),
findings AS (
  SELECT position, 'bad_key' AS violation, code FROM elements WHERE len(key) IS DISTINCT FROM 2
  UNION ALL SELECT position, 'bad_values', code FROM elements WHERE len("values") IS DISTINCT FROM 1
  UNION ALL SELECT position, 'bad_code', code FROM elements
            WHERE code IS NULL OR NOT regexp_full_match(code, '[0-9]{10}')
  UNION ALL SELECT position, 'not_integer', code FROM elements
            WHERE "values"[1] IS NULL OR NOT regexp_full_match(replace("values"[1], ',', ''), '-?[0-9]+')
  UNION ALL SELECT e.position, 'repeated_code', e.code FROM elements e JOIN repeated r ON e.code = r.code
  UNION ALL SELECT NULL, 'too_few_rows', NULL FROM (SELECT count(*) AS n FROM population_stats) WHERE n < 40000)
SELECT CAST(position AS BIGINT) AS position, violation, code FROM findings
