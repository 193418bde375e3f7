-- Rows changed more than 365 days after sampling, per kind, organisation and year of change.
WITH cur_act AS (
  SELECT * FROM activity
  QUALIFY row_number() OVER (PARTITION BY act_uid ORDER BY act_last_change DESC) = 1
),
rows AS (
  SELECT 'activity' AS kind, org_uid, act_last_change AS changed, act_start_time
  FROM (SELECT DISTINCT ON (act_uid, act_last_change) * FROM activity)
  UNION ALL
  SELECT 'result', r.org_uid, r.res_last_change, a.act_start_time
  FROM (SELECT DISTINCT ON (res_uid, res_last_change) * FROM sample_result) r
  JOIN cur_act a ON r.act_uid = a.act_uid
),
l AS (SELECT *, date_diff('microsecond', act_start_time, changed) AS late FROM rows)
SELECT kind, org_uid, CAST(year(changed) AS INTEGER) AS change_year, CAST(count(*) AS BIGINT) AS late_rows,
       CAST(max(floor(late / 86400000000.0)) AS BIGINT) AS max_days_late
FROM l WHERE late > 365 * 86400000000 GROUP BY 1, 2, 3
