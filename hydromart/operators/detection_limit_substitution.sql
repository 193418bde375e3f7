-- Statistics with half the detection limit in place of non-detects.
WITH t AS (
  SELECT *, trim(res_measure, E' \t\n\r\f\x0B') AS txt FROM sample_result
  QUALIFY row_number() OVER (PARTITION BY res_uid ORDER BY res_last_change DESC) = 1
),
res AS (
  SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(txt AS DOUBLE) END AS value,
         CASE WHEN regexp_full_match(txt, '[<>][+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(txt[2:] AS DOUBLE) END AS censored
  FROM t
),
det AS (SELECT code_uid FROM ref_code WHERE origin = 'snapshot' AND code_table = 'detection_quant_limit_type'
        GROUP BY code_uid HAVING min(code_value) IN ('Method Detection Level', 'Lower Reporting Limit')),
lim AS (SELECT res_uid, msunt_uid, min(CASE WHEN regexp_full_match(trim(rdqlmt_measure, E' \t\n\r\f\x0B'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                            THEN CAST(trim(rdqlmt_measure, E' \t\n\r\f\x0B') AS DOUBLE) END) AS v
        FROM result_detect_quant_limit WHERE dqltyp_uid IN (SELECT code_uid FROM det) GROUP BY res_uid, msunt_uid),
b AS (SELECT *, coalesce(res_detect_cond = 'Not Detected', false) OR coalesce(upper(txt) = 'ND' OR txt[1] = '<', false) AS below
      FROM res WHERE msunt_uid IS NOT NULL),
x AS (SELECT chr_uid, b.msunt_uid, below,
             CASE WHEN below THEN coalesce(CASE WHEN txt[1] = '<' THEN censored END, lim.v) / 2 ELSE value END AS x
      FROM b LEFT JOIN lim ON b.res_uid = lim.res_uid AND b.msunt_uid = lim.msunt_uid)
SELECT chr_uid, msunt_uid, count(x) AS n, count(*) FILTER (below) AS nondetects,
       count(x) FILTER (below) AS substituted, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
       median(x) AS median_value, stddev_samp(x) AS sd_value
FROM x GROUP BY chr_uid, msunt_uid HAVING count(x) > 0
