-- Current numeric pH results in state 06 sampled 2010-2019.
WITH cur_act AS (
  SELECT * FROM activity
  QUALIFY row_number() OVER (PARTITION BY act_uid ORDER BY act_last_change DESC) = 1
), cur_res AS (
  SELECT *, CASE WHEN regexp_full_match(trim(res_measure, E' \t\n\r\f\x0B'),
                 '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(res_measure, E' \t\n\r\f\x0B') AS DOUBLE) END AS value
  FROM sample_result
  QUALIFY row_number() OVER (PARTITION BY res_uid ORDER BY res_last_change DESC) = 1
), st AS (SELECT mloc_uid, min(mloc_id) AS mloc_id, min(st_fips_cd) AS st_fips_cd,
              min(latitude) AS latitude, min(longitude) AS longitude, min(huc_code) AS huc_code
       FROM monitoring_location WHERE mloc_uid IS NOT NULL GROUP BY mloc_uid)
SELECT r.res_uid, st.mloc_id AS site_id, st.latitude, st.longitude, a.act_start_time, r.value, r.msunt_uid
FROM cur_res r JOIN cur_act a ON r.act_uid = a.act_uid JOIN st ON a.mloc_uid = st.mloc_uid
WHERE r.value IS NOT NULL AND lpad(st.st_fips_cd, 2, '0') = '06'
  AND CAST(a.act_start_time AS DATE) BETWEEN DATE '2010-01-01' AND DATE '2019-12-31'
  AND r.chr_uid IN (SELECT chr_uid FROM characteristic WHERE chr_name = 'pH')
