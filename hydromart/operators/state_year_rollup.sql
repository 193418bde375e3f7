-- Results per state, characteristic group and year, with state subtotals and a total.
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
x AS (SELECT CASE WHEN st.st_fips_cd IS NOT NULL THEN lpad(st.st_fips_cd, 2, '0') END AS state_cd,
             ch.chr_group, CAST(year(a.act_start_time) AS INTEGER) AS year, a.mloc_uid
      FROM cur_res r JOIN cur_act a ON r.act_uid = a.act_uid
      LEFT JOIN st ON a.mloc_uid = st.mloc_uid
      LEFT JOIN (SELECT chr_uid, min(chr_group) AS chr_group FROM characteristic GROUP BY chr_uid) ch
        ON r.chr_uid = ch.chr_uid)
SELECT state_cd, chr_group, year, 0 AS level, CAST(count(*) AS BIGINT) AS result_count,
       CAST(count(DISTINCT mloc_uid) AS BIGINT) AS station_count FROM x GROUP BY 1, 2, 3
UNION ALL
SELECT state_cd, NULL, NULL, 1, CAST(count(*) AS BIGINT), CAST(count(DISTINCT mloc_uid) AS BIGINT) FROM x GROUP BY 1
UNION ALL
SELECT NULL, NULL, NULL, 2, CAST(count(*) AS BIGINT), CAST(count(DISTINCT mloc_uid) AS BIGINT) FROM x
