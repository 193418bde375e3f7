-- Least-squares trend per year of each station, characteristic and unit.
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
p AS (SELECT a.mloc_uid, r.chr_uid, r.msunt_uid, r.value AS v,
             date_diff('microsecond', TIMESTAMP '2000-01-01 00:00:00', a.act_start_time) / 86400000000.0 / 365.25 AS t
      FROM cur_res r JOIN cur_act a ON r.act_uid = a.act_uid
      WHERE r.value IS NOT NULL AND r.msunt_uid IS NOT NULL AND a.mloc_uid IS NOT NULL
        AND CAST(a.act_start_time AS DATE) > DATE '1900-01-01'),
g AS (SELECT mloc_uid, chr_uid, msunt_uid, count(*) AS n, regr_slope(v, t) AS slope,
             avg(v) - regr_slope(v, t) * avg(t) AS intercept, var_pop(v) AS vv, corr(t, v) AS r,
             min(t) AS t0, max(t) AS t1
      FROM p GROUP BY 1, 2, 3)
SELECT mloc_uid, chr_uid, msunt_uid, CAST(n AS BIGINT) AS n, slope AS slope_per_year, intercept,
       CASE WHEN vv > 0 THEN r * r END AS r2
FROM g WHERE n >= 3 AND t0 < t1
