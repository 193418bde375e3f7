-- Results below detection with the detection limit to report.
WITH cur_res AS (
  SELECT *, CASE WHEN regexp_full_match(trim(res_measure, E' \t\n\r\f\x0B'),
                 '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(res_measure, E' \t\n\r\f\x0B') AS DOUBLE) END AS value
  FROM sample_result
  QUALIFY row_number() OVER (PARTITION BY res_uid ORDER BY res_last_change DESC) = 1
),
nd AS (SELECT res_uid, chr_uid, trim(res_measure, E' \t\n\r\f\x0B') AS t FROM cur_res
       WHERE res_detect_cond = 'Not Detected' OR upper(trim(res_measure, E' \t\n\r\f\x0B')) = 'ND' OR starts_with(trim(res_measure, E' \t\n\r\f\x0B'), '<')),
det AS (SELECT code_uid FROM (SELECT code_uid, min(code_value) AS v FROM ref_code
        WHERE origin = 'snapshot' AND code_table = 'detection_quant_limit_type' AND code_uid IS NOT NULL
        GROUP BY code_uid) WHERE v IN ('Method Detection Level', 'Lower Reporting Limit')),
lim AS (SELECT l.res_uid, count(*) AS n,
               min(CASE WHEN l.dqltyp_uid IN (SELECT code_uid FROM det)
                         AND regexp_full_match(trim(l.rdqlmt_measure, E' \t\n\r\f\x0B'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                        THEN CAST(trim(l.rdqlmt_measure, E' \t\n\r\f\x0B') AS DOUBLE) END) AS v
        FROM result_detect_quant_limit l GROUP BY l.res_uid)
SELECT nd.res_uid, nd.chr_uid, CAST(coalesce(lim.n, 0) AS BIGINT) AS limit_count, lim.v AS limit_value,
       coalesce(CASE WHEN starts_with(nd.t, '<') AND regexp_full_match(trim(nd.t[2:], E' \t\n\r\f\x0B'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN CAST(trim(nd.t[2:], E' \t\n\r\f\x0B') AS DOUBLE) END, lim.v) AS censor_value
FROM nd LEFT JOIN lim ON nd.res_uid = lim.res_uid
