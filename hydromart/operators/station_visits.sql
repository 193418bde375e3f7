-- Field visits: activities of a station starting within two hours of the previous one.
WITH cur_act AS (
  SELECT * FROM activity
  QUALIFY row_number() OVER (PARTITION BY act_uid ORDER BY act_last_change DESC) = 1
),
o AS (SELECT mloc_uid, act_uid, act_start_time,
             lag(act_start_time) OVER (PARTITION BY mloc_uid ORDER BY act_start_time, act_uid) AS prev
      FROM cur_act WHERE mloc_uid IS NOT NULL),
f AS (SELECT *, CASE WHEN prev IS NULL OR act_start_time - prev > INTERVAL 2 HOUR THEN 1 ELSE 0 END AS new FROM o),
v AS (SELECT *, sum(new) OVER (PARTITION BY mloc_uid ORDER BY act_start_time, act_uid
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM f)
SELECT mloc_uid, min(act_start_time) AS visit_start, max(act_start_time) AS visit_end,
       CAST(count(*) AS BIGINT) AS activities, min(act_uid) AS first_act_uid
FROM v GROUP BY mloc_uid, visit
