-- NULL and unknown time-zone keys per table and column.
WITH cur_act AS (
  SELECT * FROM activity
  QUALIFY row_number() OVER (PARTITION BY act_uid ORDER BY act_last_change DESC) = 1
),
keys AS (
  SELECT 'activity' AS table_name, 'tmzone_uid_start_time' AS column_name, tmzone_uid_start_time AS k FROM cur_act
  UNION ALL SELECT 'activity', 'tmzone_uid_end_time', tmzone_uid_end_time FROM cur_act
  UNION ALL SELECT 'result_lab_sample_prep', 'tmzone_uid_start_time', tmzone_uid_start_time FROM result_lab_sample_prep
  UNION ALL SELECT 'result_lab_sample_prep', 'tmzone_uid_end_time', tmzone_uid_end_time FROM result_lab_sample_prep
),
f AS (SELECT *, k IS NOT NULL AND k NOT IN (SELECT tmzone_uid FROM time_zone) AS unknown FROM keys)
SELECT table_name, column_name, count(*) AS rows, count(*) - count(k) AS null_keys,
       count(*) FILTER (WHERE unknown) AS unknown_keys,
       coalesce(list_sort(list_distinct(list(k) FILTER (WHERE unknown))), []) AS unknown_values
FROM f GROUP BY table_name, column_name
