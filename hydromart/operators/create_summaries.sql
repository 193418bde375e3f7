-- Activity and result counts and sampling dates per station, organisation and overall.
WITH cur_act AS (
  SELECT * FROM activity
  QUALIFY row_number() OVER (PARTITION BY act_uid ORDER BY act_last_change DESC) = 1
),
cur_res AS (
  SELECT * FROM sample_result
  QUALIFY row_number() OVER (PARTITION BY res_uid ORDER BY res_last_change DESC) = 1
),
st AS (SELECT mloc_uid, min(org_uid) AS org_uid FROM monitoring_location WHERE mloc_uid IS NOT NULL GROUP BY mloc_uid),
acts AS (SELECT act_uid, mloc_uid, CAST(act_start_time AS DATE) AS d FROM cur_act WHERE mloc_uid IN (SELECT mloc_uid FROM st)),
a AS (SELECT mloc_uid, count(*) AS ac, min(d) AS fd, max(d) AS ld FROM acts GROUP BY mloc_uid),
r AS (SELECT acts.mloc_uid, count(*) AS rc FROM cur_res JOIN acts ON cur_res.act_uid = acts.act_uid GROUP BY acts.mloc_uid),
ps AS (SELECT st.org_uid, st.mloc_uid, coalesce(a.ac, 0) AS ac, coalesce(r.rc, 0) AS rc, a.fd, a.ld
       FROM st LEFT JOIN a ON st.mloc_uid = a.mloc_uid LEFT JOIN r ON st.mloc_uid = r.mloc_uid)
SELECT 'station' AS summary_level, org_uid, mloc_uid, CAST(ac AS BIGINT) AS activity_count,
       CAST(rc AS BIGINT) AS result_count, fd AS first_date, ld AS last_date FROM ps
UNION ALL
SELECT 'organization', org_uid, NULL, CAST(sum(ac) AS BIGINT), CAST(sum(rc) AS BIGINT), min(fd), max(ld)
FROM ps GROUP BY org_uid
UNION ALL
SELECT 'all', NULL, NULL, CAST(sum(ac) AS BIGINT), CAST(sum(rc) AS BIGINT), min(fd), max(ld) FROM ps
