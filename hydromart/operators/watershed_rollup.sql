-- Stations and results per hydrologic unit at 2, 4, 6 and 8 digits.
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
s AS (SELECT mloc_uid, huc_code FROM st WHERE regexp_full_match(huc_code, '[0-9]{8}|[0-9]{12}')),
n AS (SELECT a.mloc_uid, count(*) AS n FROM cur_res r JOIN cur_act a ON r.act_uid = a.act_uid GROUP BY 1),
d AS (SELECT unnest([2, 4, 6, 8]) AS digits)
SELECT CAST(d.digits AS INTEGER) AS digits, left(s.huc_code, d.digits) AS unit,
       CAST(count(*) AS BIGINT) AS stations, CAST(sum(coalesce(n.n, 0)) AS BIGINT) AS results
FROM s CROSS JOIN d LEFT JOIN n ON s.mloc_uid = n.mloc_uid GROUP BY 1, 2
