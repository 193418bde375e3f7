-- Sen's slope and Mann-Kendall S per station, characteristic and unit, by brute force
-- over all pairs of points (4 or more points per series).
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(trim(res_measure, E' \t\n\r\f\x0B'),
                 '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(res_measure, E' \t\n\r\f\x0B') AS DOUBLE) END AS value
  FROM sample_result
  QUALIFY row_number() OVER (PARTITION BY res_uid ORDER BY res_last_change DESC) = 1
),
a AS (SELECT * FROM activity
      QUALIFY row_number() OVER (PARTITION BY act_uid ORDER BY act_last_change DESC) = 1),
p AS (
  SELECT a.mloc_uid, r.chr_uid, r.msunt_uid, r.value AS v, r.res_uid AS id,
         date_diff('microsecond', TIMESTAMP '2000-01-01 00:00:00', a.act_start_time)
           / 86400000000.0 / 365.25 AS t
  FROM r JOIN a ON r.act_uid = a.act_uid
  WHERE r.value IS NOT NULL AND r.msunt_uid IS NOT NULL AND a.mloc_uid IS NOT NULL
    AND CAST(a.act_start_time AS DATE) > DATE '1900-01-01'
),
g AS (SELECT mloc_uid, chr_uid, msunt_uid, count(*) AS n FROM p GROUP BY 1, 2, 3 HAVING count(*) >= 4),
pairs AS (
  SELECT x.mloc_uid, x.chr_uid, x.msunt_uid, (y.v - x.v) / (y.t - x.t) AS slope, sign(y.v - x.v) AS sg
  FROM p x JOIN p y ON x.mloc_uid = y.mloc_uid AND x.chr_uid = y.chr_uid
                   AND x.msunt_uid = y.msunt_uid AND x.t < y.t
)
SELECT g.mloc_uid, g.chr_uid, g.msunt_uid, CAST(g.n AS BIGINT) AS n,
       CAST(count(pairs.slope) AS BIGINT) AS pairs, median(pairs.slope) AS sens_slope,
       CAST(coalesce(sum(pairs.sg), 0) AS BIGINT) AS s
FROM g LEFT JOIN pairs ON g.mloc_uid = pairs.mloc_uid AND g.chr_uid = pairs.chr_uid
                      AND g.msunt_uid = pairs.msunt_uid
GROUP BY 1, 2, 3, 4
