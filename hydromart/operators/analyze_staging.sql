-- Row counts of every staging table and statistics of its key columns.
SELECT table_name, column_name, CAST(row_count AS BIGINT) AS row_count, CAST(null_count AS BIGINT) AS null_count, CAST(distinct_count AS BIGINT) AS distinct_count, min_value, max_value FROM (
SELECT 'time_zone' AS table_name, NULL AS column_name, count(*) AS row_count, NULL::BIGINT AS null_count, NULL::BIGINT AS distinct_count, NULL AS min_value, NULL AS max_value FROM time_zone
UNION ALL
SELECT 'time_zone', 'tmzone_uid', count(*), count(*) - count(tmzone_uid), count(DISTINCT tmzone_uid), CAST(min(tmzone_uid) AS VARCHAR), CAST(max(tmzone_uid) AS VARCHAR) FROM time_zone
UNION ALL
SELECT 'ref_code' AS table_name, NULL AS column_name, count(*) AS row_count, NULL::BIGINT AS null_count, NULL::BIGINT AS distinct_count, NULL AS min_value, NULL AS max_value FROM ref_code
UNION ALL
SELECT 'ref_code', 'code_uid', count(*), count(*) - count(code_uid), count(DISTINCT code_uid), CAST(min(code_uid) AS VARCHAR), CAST(max(code_uid) AS VARCHAR) FROM ref_code
UNION ALL
SELECT 'characteristic' AS table_name, NULL AS column_name, count(*) AS row_count, NULL::BIGINT AS null_count, NULL::BIGINT AS distinct_count, NULL AS min_value, NULL AS max_value FROM characteristic
UNION ALL
SELECT 'characteristic', 'chr_uid', count(*), count(*) - count(chr_uid), count(DISTINCT chr_uid), CAST(min(chr_uid) AS VARCHAR), CAST(max(chr_uid) AS VARCHAR) FROM characteristic
UNION ALL
SELECT 'organization' AS table_name, NULL AS column_name, count(*) AS row_count, NULL::BIGINT AS null_count, NULL::BIGINT AS distinct_count, NULL AS min_value, NULL AS max_value FROM organization
UNION ALL
SELECT 'organization', 'org_uid', count(*), count(*) - count(org_uid), count(DISTINCT org_uid), CAST(min(org_uid) AS VARCHAR), CAST(max(org_uid) AS VARCHAR) FROM organization
UNION ALL
SELECT 'monitoring_location' AS table_name, NULL AS column_name, count(*) AS row_count, NULL::BIGINT AS null_count, NULL::BIGINT AS distinct_count, NULL AS min_value, NULL AS max_value FROM monitoring_location
UNION ALL
SELECT 'monitoring_location', 'mloc_uid', count(*), count(*) - count(mloc_uid), count(DISTINCT mloc_uid), CAST(min(mloc_uid) AS VARCHAR), CAST(max(mloc_uid) AS VARCHAR) FROM monitoring_location
UNION ALL
SELECT 'monitoring_location', 'org_uid', count(*), count(*) - count(org_uid), count(DISTINCT org_uid), CAST(min(org_uid) AS VARCHAR), CAST(max(org_uid) AS VARCHAR) FROM monitoring_location
UNION ALL
SELECT 'monitoring_location', 'mltyp_uid', count(*), count(*) - count(mltyp_uid), count(DISTINCT mltyp_uid), CAST(min(mltyp_uid) AS VARCHAR), CAST(max(mltyp_uid) AS VARCHAR) FROM monitoring_location
UNION ALL
SELECT 'activity' AS table_name, NULL AS column_name, count(*) AS row_count, NULL::BIGINT AS null_count, NULL::BIGINT AS distinct_count, NULL AS min_value, NULL AS max_value FROM activity
UNION ALL
SELECT 'activity', 'act_uid', count(*), count(*) - count(act_uid), count(DISTINCT act_uid), CAST(min(act_uid) AS VARCHAR), CAST(max(act_uid) AS VARCHAR) FROM activity
UNION ALL
SELECT 'activity', 'org_uid', count(*), count(*) - count(org_uid), count(DISTINCT org_uid), CAST(min(org_uid) AS VARCHAR), CAST(max(org_uid) AS VARCHAR) FROM activity
UNION ALL
SELECT 'activity', 'mloc_uid', count(*), count(*) - count(mloc_uid), count(DISTINCT mloc_uid), CAST(min(mloc_uid) AS VARCHAR), CAST(max(mloc_uid) AS VARCHAR) FROM activity
UNION ALL
SELECT 'activity', 'actyp_uid', count(*), count(*) - count(actyp_uid), count(DISTINCT actyp_uid), CAST(min(actyp_uid) AS VARCHAR), CAST(max(actyp_uid) AS VARCHAR) FROM activity
UNION ALL
SELECT 'activity', 'acmed_uid', count(*), count(*) - count(acmed_uid), count(DISTINCT acmed_uid), CAST(min(acmed_uid) AS VARCHAR), CAST(max(acmed_uid) AS VARCHAR) FROM activity
UNION ALL
SELECT 'sample_result' AS table_name, NULL AS column_name, count(*) AS row_count, NULL::BIGINT AS null_count, NULL::BIGINT AS distinct_count, NULL AS min_value, NULL AS max_value FROM sample_result
UNION ALL
SELECT 'sample_result', 'res_uid', count(*), count(*) - count(res_uid), count(DISTINCT res_uid), CAST(min(res_uid) AS VARCHAR), CAST(max(res_uid) AS VARCHAR) FROM sample_result
UNION ALL
SELECT 'sample_result', 'act_uid', count(*), count(*) - count(act_uid), count(DISTINCT act_uid), CAST(min(act_uid) AS VARCHAR), CAST(max(act_uid) AS VARCHAR) FROM sample_result
UNION ALL
SELECT 'sample_result', 'org_uid', count(*), count(*) - count(org_uid), count(DISTINCT org_uid), CAST(min(org_uid) AS VARCHAR), CAST(max(org_uid) AS VARCHAR) FROM sample_result
UNION ALL
SELECT 'sample_result', 'chr_uid', count(*), count(*) - count(chr_uid), count(DISTINCT chr_uid), CAST(min(chr_uid) AS VARCHAR), CAST(max(chr_uid) AS VARCHAR) FROM sample_result
UNION ALL
SELECT 'sample_result', 'msunt_uid', count(*), count(*) - count(msunt_uid), count(DISTINCT msunt_uid), CAST(min(msunt_uid) AS VARCHAR), CAST(max(msunt_uid) AS VARCHAR) FROM sample_result
UNION ALL
SELECT 'sample_result', 'ressta_uid', count(*), count(*) - count(ressta_uid), count(DISTINCT ressta_uid), CAST(min(ressta_uid) AS VARCHAR), CAST(max(ressta_uid) AS VARCHAR) FROM sample_result
UNION ALL
SELECT 'result_detect_quant_limit' AS table_name, NULL AS column_name, count(*) AS row_count, NULL::BIGINT AS null_count, NULL::BIGINT AS distinct_count, NULL AS min_value, NULL AS max_value FROM result_detect_quant_limit
UNION ALL
SELECT 'result_detect_quant_limit', 'rdqlmt_uid', count(*), count(*) - count(rdqlmt_uid), count(DISTINCT rdqlmt_uid), CAST(min(rdqlmt_uid) AS VARCHAR), CAST(max(rdqlmt_uid) AS VARCHAR) FROM result_detect_quant_limit
UNION ALL
SELECT 'result_detect_quant_limit', 'res_uid', count(*), count(*) - count(res_uid), count(DISTINCT res_uid), CAST(min(res_uid) AS VARCHAR), CAST(max(res_uid) AS VARCHAR) FROM result_detect_quant_limit
UNION ALL
SELECT 'result_detect_quant_limit', 'dqltyp_uid', count(*), count(*) - count(dqltyp_uid), count(DISTINCT dqltyp_uid), CAST(min(dqltyp_uid) AS VARCHAR), CAST(max(dqltyp_uid) AS VARCHAR) FROM result_detect_quant_limit
UNION ALL
SELECT 'result_detect_quant_limit', 'msunt_uid', count(*), count(*) - count(msunt_uid), count(DISTINCT msunt_uid), CAST(min(msunt_uid) AS VARCHAR), CAST(max(msunt_uid) AS VARCHAR) FROM result_detect_quant_limit
UNION ALL
SELECT 'result_lab_sample_prep' AS table_name, NULL AS column_name, count(*) AS row_count, NULL::BIGINT AS null_count, NULL::BIGINT AS distinct_count, NULL AS min_value, NULL AS max_value FROM result_lab_sample_prep
UNION ALL
SELECT 'result_lab_sample_prep', 'rlsprp_uid', count(*), count(*) - count(rlsprp_uid), count(DISTINCT rlsprp_uid), CAST(min(rlsprp_uid) AS VARCHAR), CAST(max(rlsprp_uid) AS VARCHAR) FROM result_lab_sample_prep
UNION ALL
SELECT 'result_lab_sample_prep', 'res_uid', count(*), count(*) - count(res_uid), count(DISTINCT res_uid), CAST(min(res_uid) AS VARCHAR), CAST(max(res_uid) AS VARCHAR) FROM result_lab_sample_prep
UNION ALL
SELECT 'activity_metric' AS table_name, NULL AS column_name, count(*) AS row_count, NULL::BIGINT AS null_count, NULL::BIGINT AS distinct_count, NULL AS min_value, NULL AS max_value FROM activity_metric
UNION ALL
SELECT 'activity_metric', 'actmet_uid', count(*), count(*) - count(actmet_uid), count(DISTINCT actmet_uid), CAST(min(actmet_uid) AS VARCHAR), CAST(max(actmet_uid) AS VARCHAR) FROM activity_metric
UNION ALL
SELECT 'activity_metric', 'act_uid', count(*), count(*) - count(act_uid), count(DISTINCT act_uid), CAST(min(act_uid) AS VARCHAR), CAST(max(act_uid) AS VARCHAR) FROM activity_metric
UNION ALL
SELECT 'activity_metric', 'mettyp_uid', count(*), count(*) - count(mettyp_uid), count(DISTINCT mettyp_uid), CAST(min(mettyp_uid) AS VARCHAR), CAST(max(mettyp_uid) AS VARCHAR) FROM activity_metric
UNION ALL
SELECT 'activity_metric', 'msunt_uid', count(*), count(*) - count(msunt_uid), count(DISTINCT msunt_uid), CAST(min(msunt_uid) AS VARCHAR), CAST(max(msunt_uid) AS VARCHAR) FROM activity_metric
)
