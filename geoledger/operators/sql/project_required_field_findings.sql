-- Project records (JSON objects) missing a required key, or with a malformed location object.
-- One leading byte-order mark is ignored; a comma before a closing bracket (outside strings),
-- which DuckDB accepts, makes the text invalid JSON.
WITH texts AS (
  SELECT extract_id, page_file, position, CASE WHEN starts_with(record_json, chr(65279)) THEN substr(record_json, 2) ELSE record_json END AS record_json
  FROM api_records),
objects AS (
  SELECT extract_id, page_file, position, record_json, json_keys(record_json) AS keys
  FROM texts
  WHERE CASE WHEN json_valid(record_json)
             THEN json_type(record_json) = 'OBJECT' AND NOT regexp_matches(regexp_replace(record_json, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[}\]]')
             ELSE false END),
required AS (
  SELECT unnest(['amountPaid', 'budget', 'category', 'completionDate', 'contractId', 'contractor',
                 'description', 'infraYear', 'latitude', 'location', 'longitude', 'programName',
                 'progress', 'sourceOfFunds', 'startDate', 'status']) AS field),
findings AS (
  SELECT o.extract_id, o.page_file, o.position, r.field, 'absent' AS violation
  FROM objects o, required r WHERE NOT list_contains(o.keys, r.field)
  UNION ALL
  SELECT extract_id, page_file, position, 'location', 'not_an_object' FROM objects
  WHERE list_contains(keys, 'location') AND json_type(record_json, '$.location') <> 'OBJECT'
  UNION ALL
  SELECT o.extract_id, o.page_file, o.position, 'location.' || n.name, 'absent'
  FROM objects o, (SELECT unnest(['region', 'province']) AS name) n
  WHERE list_contains(o.keys, 'location') AND json_type(o.record_json, '$.location') = 'OBJECT'
    AND NOT list_contains(json_keys(o.record_json, '$.location'), n.name))
SELECT extract_id, page_file, CAST(position AS INTEGER) AS position, field, violation FROM findings
