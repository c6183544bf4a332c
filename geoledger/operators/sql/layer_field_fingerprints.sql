-- Order- and repeat-independent SHA-256 of each flood extract's declared field names.
WITH names AS (
  SELECT extract_id,
         list_sort(list_distinct(list_filter(json_extract_string(metadata_json, '$.fields[*].name'),
                                             lambda x: x IS NOT NULL))) AS names
  FROM flood_layers
  WHERE CASE WHEN json_valid(metadata_json) THEN json_type(metadata_json) = 'OBJECT' ELSE false END
    AND json_type(metadata_json, '$.fields') = 'ARRAY')
SELECT extract_id, CAST(len(names) AS INTEGER) AS field_count, sha256(array_to_string(names, '|')) AS fingerprint
FROM names
