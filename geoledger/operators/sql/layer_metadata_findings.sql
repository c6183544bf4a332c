-- Flood layer metadata that cannot drive a paged extract: errors, no paging, a page limit below
-- the requested page size, no object-id field, or required fields the layer does not declare.
WITH page_size AS (
  SELECT extract_id, max(requested_count) AS page_size FROM flood_pages GROUP BY extract_id),
layers AS (
  SELECT l.extract_id, l.metadata_json AS m, coalesce(p.page_size, 1000) AS page_size,
         coalesce(CASE WHEN json_valid(l.metadata_json) THEN json_type(l.metadata_json) = 'OBJECT' ELSE false END, false) AS is_object
  FROM flood_layers l LEFT JOIN page_size p USING (extract_id)),
ok AS (
  SELECT extract_id, m, page_size, json_keys(m) AS keys,
         json_extract_string(m, '$.objectIdField') AS id_field,
         TRY_CAST(json_extract_string(m, '$.maxRecordCount') AS DOUBLE) AS max_records,
         json_type(m, '$.advancedQueryCapabilities.supportsPagination') = 'BOOLEAN'
           AND json_extract_string(m, '$.advancedQueryCapabilities.supportsPagination') = 'true' AS paging,
         coalesce(json_extract_string(m, '$.fields[*].name'), []) AS names
  FROM layers WHERE is_object),
wanted AS (
  SELECT extract_id, names, id_field AS field FROM ok WHERE id_field <> ''
  UNION
  SELECT extract_id, names, r.field FROM ok,
    (SELECT unnest(['ABC', 'CompletionDateActual', 'ContractCost', 'ContractID', 'Contractor',
                    'DistrictEngineeringOffice', 'InfraYear', 'Latitude', 'Longitude', 'Municipality',
                    'ProjectComponentID', 'ProjectDescription', 'ProjectID', 'Province', 'Region', 'StartDate',
                    'TypeofWork', 'infra_type']) AS field) r)
SELECT extract_id, 'invalid_json' AS violation, NULL::VARCHAR AS field FROM layers WHERE NOT is_object
UNION
SELECT extract_id, 'error', NULL FROM ok WHERE list_contains(keys, 'error')
UNION
SELECT extract_id, 'no_pagination', NULL FROM ok WHERE NOT coalesce(paging, false)
UNION
SELECT extract_id, 'max_record_count', NULL FROM ok WHERE max_records IS NULL OR max_records < page_size
UNION
SELECT extract_id, 'no_object_id_field', NULL FROM ok WHERE id_field IS NULL OR id_field = ''
UNION
SELECT extract_id, 'undeclared_field', field FROM wanted WHERE NOT list_contains(names, field)
