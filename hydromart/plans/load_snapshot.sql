-- Rows landed per listed snapshot table, repeats and versions kept.
SELECT 'time_zone' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM time_zone
UNION ALL
SELECT 'ref_code' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ref_code
UNION ALL
SELECT 'characteristic' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM characteristic
UNION ALL
SELECT 'organization' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM organization
UNION ALL
SELECT 'monitoring_location' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM monitoring_location
UNION ALL
SELECT 'activity' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM activity
UNION ALL
SELECT 'sample_result' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM sample_result
UNION ALL
SELECT 'result_detect_quant_limit' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM result_detect_quant_limit
UNION ALL
SELECT 'result_lab_sample_prep' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM result_lab_sample_prep
UNION ALL
SELECT 'activity_metric' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM activity_metric
