-- Biological metric values per metric type, station and year.
WITH cur_act AS (
  SELECT * FROM activity
  QUALIFY row_number() OVER (PARTITION BY act_uid ORDER BY act_last_change DESC) = 1
), st AS (SELECT mloc_uid, min(mloc_id) AS mloc_id, min(st_fips_cd) AS st_fips_cd,
              min(latitude) AS latitude, min(longitude) AS longitude, min(huc_code) AS huc_code
       FROM monitoring_location WHERE mloc_uid IS NOT NULL GROUP BY mloc_uid)
SELECT m.mettyp_uid, a.mloc_uid, CAST(year(a.act_start_time) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS metrics, CAST(count(m.actmet_value) AS BIGINT) AS valued,
       avg(m.actmet_value) AS mean_value, max(m.actmet_value) AS max_value, avg(m.actmet_score) AS mean_score
FROM activity_metric m JOIN cur_act a ON m.act_uid = a.act_uid JOIN st ON a.mloc_uid = st.mloc_uid
GROUP BY 1, 2, 3
