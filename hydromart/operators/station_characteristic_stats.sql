-- Numeric result statistics per station, characteristic and unit.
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
SELECT a.mloc_uid, r.chr_uid, r.msunt_uid, CAST(count(*) AS BIGINT) AS n, min(r.value) AS min_value,
       max(r.value) AS max_value, avg(r.value) AS mean_value, median(r.value) AS median_value,
       min(CAST(a.act_start_time AS DATE)) AS first_date, max(CAST(a.act_start_time AS DATE)) AS last_date
FROM cur_res r JOIN cur_act a ON r.act_uid = a.act_uid JOIN st ON a.mloc_uid = st.mloc_uid
WHERE r.value IS NOT NULL AND r.msunt_uid IS NOT NULL
GROUP BY 1, 2, 3
