-- Boundary files whose level or versions are missing, whose declared feature count differs
-- from the features read, or whose rows disagree on the file metadata.
WITH per_file AS (
  SELECT file_name, count(*) AS parsed, max(file_feature_count) AS declared,
         count(DISTINCT (file_level, file_code_version, file_boundary_version, file_feature_count)) AS variants,
         bool_or(file_level IS NULL OR trim(file_level) = '') AS no_level,
         bool_or(file_code_version IS NULL OR file_code_version = ''
                 OR file_boundary_version IS NULL OR file_boundary_version = '') AS no_version,
         bool_or(file_feature_count IS NULL) AS null_count
  FROM boundary_features GROUP BY file_name),
findings AS (
  SELECT file_name, 'no_level' AS violation, declared, parsed FROM per_file WHERE no_level
  UNION ALL SELECT file_name, 'no_version', declared, parsed FROM per_file WHERE no_version
  UNION ALL SELECT file_name, 'count_mismatch', declared, parsed FROM per_file
            WHERE null_count OR declared IS NULL OR declared <> parsed
  UNION ALL SELECT file_name, 'repeated_metadata', declared, parsed FROM per_file WHERE variants > 1
  UNION ALL SELECT NULL, 'no_features', NULL, 0 FROM (SELECT count(*) AS n FROM boundary_features) WHERE n = 0)
SELECT file_name, violation, CAST(declared AS BIGINT) AS declared, CAST(parsed AS BIGINT) AS parsed FROM findings
