-- Elapsed minutes of lab preparations per method, in true elapsed time.
WITH tz AS (SELECT tmzone_uid, min(utc_offset_minutes) AS off FROM time_zone GROUP BY tmzone_uid),
x AS (
  SELECT p.rlsprp_method_id,
         p.rlsprp_end_time IS NOT NULL AND s.off IS NOT NULL AND e.off IS NOT NULL AS used,
         date_diff('microsecond', p.rlsprp_start_time - to_minutes(CAST(s.off AS BIGINT)),
                   p.rlsprp_end_time - to_minutes(CAST(e.off AS BIGINT))) / 60000000.0 AS mins
  FROM result_lab_sample_prep p
  LEFT JOIN tz s ON p.tmzone_uid_start_time = s.tmzone_uid
  LEFT JOIN tz e ON p.tmzone_uid_end_time = e.tmzone_uid
)
SELECT rlsprp_method_id, CAST(count(*) FILTER (WHERE used) AS BIGINT) AS preps,
       CAST(count(*) FILTER (WHERE used AND mins < 0) AS BIGINT) AS negative,
       min(mins) FILTER (WHERE used) AS min_minutes, max(mins) FILTER (WHERE used) AS max_minutes,
       avg(mins) FILTER (WHERE used) AS mean_minutes,
       CAST(count(*) FILTER (WHERE NOT used) AS BIGINT) AS skipped
FROM x GROUP BY rlsprp_method_id
