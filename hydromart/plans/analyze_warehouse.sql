-- Statistics of the staged warehouse tables over their bigint key columns.
WITH st AS (SELECT mloc_uid, min(org_uid) AS org_uid FROM monitoring_location
            WHERE mloc_uid IS NOT NULL GROUP BY mloc_uid),
act AS (SELECT act_uid, org_uid, mloc_uid FROM activity
        QUALIFY row_number() OVER (PARTITION BY act_uid ORDER BY act_last_change DESC) = 1),
met AS (SELECT actmet_uid, act_uid FROM activity_metric),
res AS (SELECT res_uid, act_uid, org_uid FROM sample_result
        QUALIFY row_number() OVER (PARTITION BY res_uid ORDER BY res_last_change DESC) = 1),
lim AS (SELECT l.rdqlmt_uid, l.res_uid, r.act_uid FROM result_detect_quant_limit l
        LEFT JOIN res r ON l.res_uid = r.res_uid)
SELECT table_name, column_name, CAST(row_count AS BIGINT) AS row_count,
       CAST(null_count AS BIGINT) AS null_count, CAST(distinct_count AS BIGINT) AS distinct_count,
       min_value, max_value FROM (
SELECT 'station' AS table_name, NULL AS column_name, count(*) AS row_count, NULL::BIGINT AS null_count, NULL::BIGINT AS distinct_count, NULL AS min_value, NULL AS max_value FROM st
UNION ALL
SELECT 'station', 'mloc_uid', count(*), count(*) - count(mloc_uid), count(DISTINCT mloc_uid), CAST(min(mloc_uid) AS VARCHAR), CAST(max(mloc_uid) AS VARCHAR) FROM st
UNION ALL
SELECT 'station', 'org_uid', count(*), count(*) - count(org_uid), count(DISTINCT org_uid), CAST(min(org_uid) AS VARCHAR), CAST(max(org_uid) AS VARCHAR) FROM st
UNION ALL
SELECT 'activity' AS table_name, NULL AS column_name, count(*) AS row_count, NULL::BIGINT AS null_count, NULL::BIGINT AS distinct_count, NULL AS min_value, NULL AS max_value FROM act
UNION ALL
SELECT 'activity', 'act_uid', count(*), count(*) - count(act_uid), count(DISTINCT act_uid), CAST(min(act_uid) AS VARCHAR), CAST(max(act_uid) AS VARCHAR) FROM act
UNION ALL
SELECT 'activity', 'org_uid', count(*), count(*) - count(org_uid), count(DISTINCT org_uid), CAST(min(org_uid) AS VARCHAR), CAST(max(org_uid) AS VARCHAR) FROM act
UNION ALL
SELECT 'activity', 'mloc_uid', count(*), count(*) - count(mloc_uid), count(DISTINCT mloc_uid), CAST(min(mloc_uid) AS VARCHAR), CAST(max(mloc_uid) AS VARCHAR) FROM act
UNION ALL
SELECT 'activity_metric' AS table_name, NULL AS column_name, count(*) AS row_count, NULL::BIGINT AS null_count, NULL::BIGINT AS distinct_count, NULL AS min_value, NULL AS max_value FROM met
UNION ALL
SELECT 'activity_metric', 'actmet_uid', count(*), count(*) - count(actmet_uid), count(DISTINCT actmet_uid), CAST(min(actmet_uid) AS VARCHAR), CAST(max(actmet_uid) AS VARCHAR) FROM met
UNION ALL
SELECT 'activity_metric', 'act_uid', count(*), count(*) - count(act_uid), count(DISTINCT act_uid), CAST(min(act_uid) AS VARCHAR), CAST(max(act_uid) AS VARCHAR) FROM met
UNION ALL
SELECT 'result' AS table_name, NULL AS column_name, count(*) AS row_count, NULL::BIGINT AS null_count, NULL::BIGINT AS distinct_count, NULL AS min_value, NULL AS max_value FROM res
UNION ALL
SELECT 'result', 'res_uid', count(*), count(*) - count(res_uid), count(DISTINCT res_uid), CAST(min(res_uid) AS VARCHAR), CAST(max(res_uid) AS VARCHAR) FROM res
UNION ALL
SELECT 'result', 'act_uid', count(*), count(*) - count(act_uid), count(DISTINCT act_uid), CAST(min(act_uid) AS VARCHAR), CAST(max(act_uid) AS VARCHAR) FROM res
UNION ALL
SELECT 'result', 'org_uid', count(*), count(*) - count(org_uid), count(DISTINCT org_uid), CAST(min(org_uid) AS VARCHAR), CAST(max(org_uid) AS VARCHAR) FROM res
UNION ALL
SELECT 'detection_limit' AS table_name, NULL AS column_name, count(*) AS row_count, NULL::BIGINT AS null_count, NULL::BIGINT AS distinct_count, NULL AS min_value, NULL AS max_value FROM lim
UNION ALL
SELECT 'detection_limit', 'rdqlmt_uid', count(*), count(*) - count(rdqlmt_uid), count(DISTINCT rdqlmt_uid), CAST(min(rdqlmt_uid) AS VARCHAR), CAST(max(rdqlmt_uid) AS VARCHAR) FROM lim
UNION ALL
SELECT 'detection_limit', 'res_uid', count(*), count(*) - count(res_uid), count(DISTINCT res_uid), CAST(min(res_uid) AS VARCHAR), CAST(max(res_uid) AS VARCHAR) FROM lim
UNION ALL
SELECT 'detection_limit', 'act_uid', count(*), count(*) - count(act_uid), count(DISTINCT act_uid), CAST(min(act_uid) AS VARCHAR), CAST(max(act_uid) AS VARCHAR) FROM lim
)
