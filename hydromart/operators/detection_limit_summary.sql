-- Limits per characteristic, limit type and unit.
WITH cur_res AS (
  SELECT *, CASE WHEN regexp_full_match(trim(res_measure, E' \t\n\r\f\x0B'),
                 '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(res_measure, E' \t\n\r\f\x0B') AS DOUBLE) END AS value
  FROM sample_result
  QUALIFY row_number() OVER (PARTITION BY res_uid ORDER BY res_last_change DESC) = 1
),
l AS (SELECT r.chr_uid, l.dqltyp_uid, l.msunt_uid,
             CASE WHEN regexp_full_match(trim(l.rdqlmt_measure, E' \t\n\r\f\x0B'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN CAST(trim(l.rdqlmt_measure, E' \t\n\r\f\x0B') AS DOUBLE) END AS v
      FROM result_detect_quant_limit l JOIN cur_res r ON l.res_uid = r.res_uid)
SELECT chr_uid, dqltyp_uid, msunt_uid, CAST(count(*) AS BIGINT) AS limits, CAST(count(v) AS BIGINT) AS numeric,
       min(v) AS min_limit, max(v) AS max_limit, median(v) AS median_limit
FROM l GROUP BY chr_uid, dqltyp_uid, msunt_uid
