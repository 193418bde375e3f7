-- Warehouse detection-limit table: one row per limit with result, type, value and unit.
WITH res AS (
  SELECT * FROM sample_result
  QUALIFY row_number() OVER (PARTITION BY res_uid ORDER BY res_last_change DESC) = 1
),
lt AS (SELECT code_uid, min(code_value) AS v FROM ref_code
       WHERE origin = 'snapshot' AND code_table = 'detection_quant_limit_type'
         AND code_uid IS NOT NULL GROUP BY code_uid),
un AS (SELECT code_uid, min(code_value) AS v FROM ref_code
       WHERE origin = 'snapshot' AND code_table = 'measurement_unit' AND code_uid IS NOT NULL
       GROUP BY code_uid)
SELECT l.rdqlmt_uid, CAST(3 AS INTEGER) AS data_source_id, l.res_uid, r.act_uid,
       lt.v AS limit_type, l.rdqlmt_measure AS limit_text,
       CASE WHEN regexp_full_match(trim(l.rdqlmt_measure, E' \t\n\r\f\x0B'),
                 '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(l.rdqlmt_measure, E' \t\n\r\f\x0B') AS DOUBLE) END AS limit_value,
       un.v AS unit
FROM result_detect_quant_limit l
LEFT JOIN res r ON l.res_uid = r.res_uid
LEFT JOIN lt ON l.dqltyp_uid = lt.code_uid
LEFT JOIN un ON l.msunt_uid = un.code_uid
