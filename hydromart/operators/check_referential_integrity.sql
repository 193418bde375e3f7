-- Violations per declared constraint.
WITH cur_act AS (
  SELECT * FROM activity
  QUALIFY row_number() OVER (PARTITION BY act_uid ORDER BY act_last_change DESC) = 1
),
cur_res AS (
  SELECT * FROM sample_result
  QUALIFY row_number() OVER (PARTITION BY res_uid ORDER BY res_last_change DESC) = 1
),
orph AS (
  SELECT DISTINCT 'activity_station' AS constraint_name, act_uid AS child_uid, mloc_uid AS missing_key
  FROM cur_act WHERE mloc_uid IS NOT NULL
    AND mloc_uid NOT IN (SELECT mloc_uid FROM monitoring_location WHERE mloc_uid IS NOT NULL)
  UNION ALL
  SELECT DISTINCT 'metric_activity', actmet_uid, act_uid FROM activity_metric
  WHERE act_uid IS NOT NULL AND act_uid NOT IN (SELECT act_uid FROM activity WHERE act_uid IS NOT NULL)
  UNION ALL
  SELECT DISTINCT 'result_activity', res_uid, act_uid FROM cur_res
  WHERE act_uid IS NOT NULL AND act_uid NOT IN (SELECT act_uid FROM activity WHERE act_uid IS NOT NULL)
  UNION ALL
  SELECT DISTINCT 'limit_result', rdqlmt_uid, res_uid FROM result_detect_quant_limit
  WHERE res_uid IS NOT NULL AND res_uid NOT IN (SELECT res_uid FROM sample_result WHERE res_uid IS NOT NULL)
  UNION ALL
  SELECT DISTINCT 'prep_result', rlsprp_uid, res_uid FROM result_lab_sample_prep
  WHERE res_uid IS NOT NULL AND res_uid NOT IN (SELECT res_uid FROM sample_result WHERE res_uid IS NOT NULL)
),
cons AS (SELECT * FROM (VALUES
  ('activity_station', 'activity', 'monitoring_location'),
  ('metric_activity', 'activity_metric', 'activity'),
  ('result_activity', 'sample_result', 'activity'),
  ('limit_result', 'result_detect_quant_limit', 'sample_result'),
  ('prep_result', 'result_lab_sample_prep', 'sample_result')) t(constraint_name, child_table, parent_table))
SELECT c.constraint_name, c.child_table, c.parent_table,
       CAST(count(o.child_uid) AS BIGINT) AS violations, count(o.child_uid) = 0 AS passed
FROM cons c LEFT JOIN orph o ON c.constraint_name = o.constraint_name
GROUP BY c.constraint_name, c.child_table, c.parent_table
