-- Each result with its lab preparations and the zone codes of their start and end.
WITH res AS (SELECT DISTINCT res_uid FROM sample_result WHERE res_uid IS NOT NULL),
tz AS (SELECT tmzone_uid, min(tmzone_cd) AS cd FROM time_zone GROUP BY tmzone_uid)
SELECT r.res_uid, p.rlsprp_uid, p.rlsprp_start_time, ps.cd AS start_zone,
       p.rlsprp_end_time, pe.cd AS end_zone
FROM res r
LEFT JOIN result_lab_sample_prep p ON r.res_uid = p.res_uid
LEFT JOIN tz ps ON p.tmzone_uid_start_time = ps.tmzone_uid
LEFT JOIN tz pe ON p.tmzone_uid_end_time = pe.tmzone_uid
