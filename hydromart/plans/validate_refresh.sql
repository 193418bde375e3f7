-- First load of the staged tables under the default rules: at least one row, at most
-- 10% change (no live counts yet, so every change check passes).
WITH n AS (
  SELECT 'station' AS table_name, count(DISTINCT mloc_uid) AS new_rows FROM monitoring_location
  WHERE mloc_uid IS NOT NULL
  UNION ALL SELECT 'activity', count(DISTINCT act_uid) FROM activity
  UNION ALL SELECT 'activity_metric', count(DISTINCT actmet_uid) FROM activity_metric
  UNION ALL SELECT 'result', count(DISTINCT res_uid) FROM sample_result
  UNION ALL SELECT 'detection_limit', count(DISTINCT rdqlmt_uid) FROM result_detect_quant_limit
)
SELECT table_name, CAST(new_rows AS BIGINT) AS new_rows, CAST(NULL AS BIGINT) AS old_rows,
       new_rows >= 1 AS count_ok, TRUE AS change_ok, new_rows >= 1 AS passed
FROM n
