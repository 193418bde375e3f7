-- Warehouse result table: current results with activity, site, codes and numeric value.
WITH res AS (
  SELECT * FROM sample_result
  QUALIFY row_number() OVER (PARTITION BY res_uid ORDER BY res_last_change DESC) = 1
),
act AS (
  SELECT * FROM activity
  QUALIFY row_number() OVER (PARTITION BY act_uid ORDER BY act_last_change DESC) = 1
),
site AS (SELECT mloc_uid, min(mloc_id) AS site_id FROM monitoring_location
         WHERE mloc_uid IS NOT NULL GROUP BY mloc_uid),
ch AS (SELECT chr_uid, min(chr_name) AS chr_name FROM characteristic GROUP BY chr_uid),
un AS (SELECT code_uid, min(code_value) AS v FROM ref_code
       WHERE origin = 'snapshot' AND code_table = 'measurement_unit' AND code_uid IS NOT NULL
       GROUP BY code_uid),
st AS (SELECT code_uid, min(code_value) AS v FROM ref_code
       WHERE origin = 'snapshot' AND code_table = 'result_status' AND code_uid IS NOT NULL
       GROUP BY code_uid)
SELECT r.res_uid, CAST(3 AS INTEGER) AS data_source_id, r.act_uid, a.act_id, s.site_id,
       r.org_uid, ch.chr_name AS characteristic, un.v AS unit, st.v AS status,
       r.res_measure AS measure_text,
       CASE WHEN regexp_full_match(trim(r.res_measure, E' \t\n\r\f\x0B'),
                 '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(r.res_measure, E' \t\n\r\f\x0B') AS DOUBLE) END AS measure_value,
       r.res_last_change
FROM res r
LEFT JOIN act a ON r.act_uid = a.act_uid
LEFT JOIN site s ON a.mloc_uid = s.mloc_uid
LEFT JOIN ch ON r.chr_uid = ch.chr_uid
LEFT JOIN un ON r.msunt_uid = un.code_uid
LEFT JOIN st ON r.ressta_uid = st.code_uid
