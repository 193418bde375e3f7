-- Numeric results in the main unit of their characteristic.
WITH t AS (
  SELECT *, trim(res_measure, E' \t\n\r\f\x0B') AS txt FROM sample_result
  QUALIFY row_number() OVER (PARTITION BY res_uid ORDER BY res_last_change DESC) = 1
),
res AS (
  SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(txt AS DOUBLE) END AS value,
         CASE WHEN regexp_full_match(txt, '[<>][+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(txt[2:] AS DOUBLE) END AS censored
  FROM t
),
un AS (SELECT code_uid, min(code_value) AS unit FROM ref_code
       WHERE origin = 'snapshot' AND code_table = 'measurement_unit' GROUP BY code_uid),
main AS (SELECT chr_uid, unit AS main_unit FROM res JOIN un ON msunt_uid = code_uid WHERE unit IS NOT NULL
         GROUP BY chr_uid, msunt_uid, unit
         QUALIFY row_number() OVER (PARTITION BY chr_uid ORDER BY count(*) DESC, msunt_uid) = 1),
j AS (SELECT res_uid, org_uid, res.chr_uid, value, unit, main_unit, lower(trim(unit)) AS a, lower(trim(main_unit)) AS b
      FROM res LEFT JOIN un ON msunt_uid = code_uid LEFT JOIN main ON res.chr_uid = main.chr_uid
      WHERE value IS NOT NULL)
SELECT res_uid, org_uid, chr_uid, value, unit,
       CASE WHEN a = b THEN value
            WHEN a = 'mg/l' AND b = 'ug/l' OR a = 'ug/l' AND b = 'ng/l' THEN value * 1000
            WHEN a = 'ug/l' AND b = 'mg/l' OR a = 'ng/l' AND b = 'ug/l' THEN value / 1000
            WHEN a = 'mg/l' AND b = 'ng/l' THEN value * 1000000
            WHEN a = 'ng/l' AND b = 'mg/l' THEN value / 1000000
            WHEN a = 'deg c' AND b = 'deg f' THEN 1.8 * value + 32
            WHEN a = 'deg f' AND b = 'deg c' THEN (value - 32) / 1.8
            WHEN a = 'ft' AND b = 'm' THEN value * 0.3048
            WHEN a = 'm' AND b = 'ft' THEN value / 0.3048 END AS main_value,
       main_unit
FROM j
