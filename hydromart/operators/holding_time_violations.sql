-- Lab preparations started more than 48 hours after sampling, both in UTC.
WITH cur_act AS (
  SELECT * FROM activity
  QUALIFY row_number() OVER (PARTITION BY act_uid ORDER BY act_last_change DESC) = 1
), cur_res AS (
  SELECT *, CASE WHEN regexp_full_match(trim(res_measure, E' \t\n\r\f\x0B'),
                 '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(res_measure, E' \t\n\r\f\x0B') AS DOUBLE) END AS value
  FROM sample_result
  QUALIFY row_number() OVER (PARTITION BY res_uid ORDER BY res_last_change DESC) = 1
),
tz AS (SELECT tmzone_uid, min(utc_offset_minutes) AS off FROM time_zone GROUP BY tmzone_uid),
x AS (
  SELECT p.rlsprp_uid, p.res_uid, a.act_uid,
         a.act_start_time - to_minutes(CAST(ta.off AS BIGINT)) AS sampled_utc,
         p.rlsprp_start_time - to_minutes(CAST(tp.off AS BIGINT)) AS prep_utc
  FROM result_lab_sample_prep p JOIN cur_res r ON p.res_uid = r.res_uid
  JOIN cur_act a ON r.act_uid = a.act_uid
  JOIN tz ta ON a.tmzone_uid_start_time = ta.tmzone_uid
  JOIN tz tp ON p.tmzone_uid_start_time = tp.tmzone_uid
)
SELECT *, date_diff('microsecond', sampled_utc, prep_utc) / 3600000000.0 AS hours_held
FROM x WHERE date_diff('microsecond', sampled_utc, prep_utc) > 48 * 3600000000
