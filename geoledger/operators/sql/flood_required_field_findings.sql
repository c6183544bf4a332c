-- Flood features whose properties or geometry is not a JSON object, or whose properties lack an attribute.
-- One leading byte-order mark is ignored; a comma before a closing bracket (outside strings),
-- which DuckDB accepts, makes the text invalid JSON.
WITH texts AS (
  SELECT extract_id, page_file, position,
         CASE WHEN starts_with(properties_json, chr(65279)) THEN substr(properties_json, 2) ELSE properties_json END AS properties_json,
         CASE WHEN starts_with(geometry_json, chr(65279)) THEN substr(geometry_json, 2) ELSE geometry_json END AS geometry_json
  FROM flood_features),
features AS (
  SELECT extract_id, page_file, position, properties_json, geometry_json,
         CASE WHEN json_valid(properties_json)
              THEN json_type(properties_json) = 'OBJECT' AND NOT regexp_matches(regexp_replace(properties_json, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[}\]]')
              ELSE false END AS props_object,
         coalesce(CASE WHEN json_valid(geometry_json)
                       THEN json_type(geometry_json) = 'OBJECT' AND NOT regexp_matches(regexp_replace(geometry_json, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[}\]]')
                       ELSE false END, false) AS geom_object
  FROM texts),
required AS (
  SELECT unnest(['ABC', 'CompletionDateActual', 'ContractCost', 'ContractID', 'Contractor',
                 'DistrictEngineeringOffice', 'InfraYear', 'Latitude', 'Longitude', 'Municipality',
                 'ProjectComponentID', 'ProjectDescription', 'ProjectID', 'Province', 'Region', 'StartDate',
                 'TypeofWork', 'infra_type']) AS field),
findings AS (
  SELECT extract_id, page_file, position, 'properties' AS field, 'not_an_object' AS violation
  FROM features WHERE NOT props_object
  UNION ALL SELECT extract_id, page_file, position, 'geometry', 'not_an_object' FROM features WHERE NOT geom_object
  UNION ALL
  SELECT f.extract_id, f.page_file, f.position, r.field, 'absent'
  FROM features f, required r
  WHERE f.props_object AND NOT list_contains(json_keys(f.properties_json), r.field))
SELECT extract_id, page_file, CAST(position AS INTEGER) AS position, field, violation FROM findings
