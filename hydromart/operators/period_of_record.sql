-- First and last sample date, sampling days and years per station and characteristic.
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
       FROM monitoring_location WHERE mloc_uid IS NOT NULL GROUP BY mloc_uid),
x AS (SELECT a.mloc_uid, r.chr_uid, CAST(a.act_start_time AS DATE) AS d
      FROM cur_res r JOIN cur_act a ON r.act_uid = a.act_uid JOIN st ON a.mloc_uid = st.mloc_uid
      WHERE CAST(a.act_start_time AS DATE) <> DATE '1900-01-01')
SELECT mloc_uid, chr_uid, min(d) AS first_date, max(d) AS last_date,
       CAST(count(DISTINCT d) AS BIGINT) AS sample_days, CAST(count(DISTINCT year(d)) AS INTEGER) AS years,
       CAST(count(*) AS BIGINT) AS results
FROM x GROUP BY mloc_uid, chr_uid
