-- Results above the drinking-water limit per station and contaminant, in exact decimals.
WITH t AS (
  SELECT *, trim(res_measure, E' \t\n\r\f\x0B') AS txt FROM sample_result
  QUALIFY row_number() OVER (PARTITION BY res_uid ORDER BY res_last_change DESC) = 1
),
res AS (
  SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(txt AS DOUBLE) END AS value,
         CASE WHEN regexp_full_match(txt, '[<>][+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(txt[2:] AS DOUBLE) END AS censored
  FROM t
),
act AS (SELECT * FROM activity QUALIFY row_number() OVER (PARTITION BY act_uid ORDER BY act_last_change DESC) = 1),
code AS (SELECT code_table, code_uid, min(code_value) AS v FROM ref_code WHERE origin = 'snapshot' GROUP BY ALL),
lim(chr_name, lim) AS (VALUES ('Nitrate', 10.0), ('Nitrite', 1.0), ('Arsenic', 0.01), ('Lead', 0.015),
                              ('Cadmium', 0.005), ('Selenium', 0.05)),
x AS (SELECT a.mloc_uid, l.chr_name, CASE WHEN r.censored IS NOT NULL THEN r.txt[1] ELSE '' END AS q,
             CAST(coalesce(r.value, r.censored) AS DECIMAL(38, 12)) AS v,
             CAST(l.lim * CASE u.v WHEN 'mg/l' THEN 1 WHEN 'ug/l' THEN 1000 ELSE 1000000 END AS DECIMAL(38, 12)) AS lim
      FROM res r JOIN act a ON r.act_uid = a.act_uid
      JOIN characteristic c ON r.chr_uid = c.chr_uid JOIN lim l ON c.chr_name = l.chr_name
      JOIN code u ON u.code_table = 'measurement_unit' AND u.code_uid = r.msunt_uid AND u.v IN ('mg/l', 'ug/l', 'ng/l')
      LEFT JOIN code s ON s.code_table = 'result_status' AND s.code_uid = r.ressta_uid
      LEFT JOIN code t ON t.code_table = 'activity_type' AND t.code_uid = a.actyp_uid
      WHERE coalesce(r.value, r.censored) IS NOT NULL AND s.v IS DISTINCT FROM 'Rejected'
        AND NOT coalesce(starts_with(t.v, 'Quality Control'), false)
        AND a.mloc_uid IN (SELECT mloc_uid FROM monitoring_location))
SELECT mloc_uid, chr_name, count(*) AS results,
       count(*) FILTER (q = '' AND v > lim OR q = '>' AND v >= lim) AS exceeding,
       count(*) FILTER (q = '<' AND v > lim OR q = '>' AND v < lim) AS undecided
FROM x GROUP BY mloc_uid, chr_name
