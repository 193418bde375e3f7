-- Dissolved results that are larger than a total of the same sample.
WITH t AS (
  SELECT *, trim(res_measure, E' \t\n\r\f\x0B') AS txt FROM sample_result
  QUALIFY row_number() OVER (PARTITION BY res_uid ORDER BY res_last_change DESC) = 1
),
res AS (
  SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(txt AS DOUBLE) END AS value,
         CASE WHEN regexp_full_match(txt, '[<>][+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(txt[2:] AS DOUBLE) END AS censored
  FROM t
),
f AS (SELECT *, lower(trim(sample_fraction, E' \t\n\r\f\x0B')) AS fraction FROM res WHERE value IS NOT NULL)
SELECT d.res_uid AS dissolved_uid, t.res_uid AS total_uid, d.act_uid, d.chr_uid, d.msunt_uid,
       d.value AS dissolved_value, t.value AS total_value
FROM f d JOIN f t ON d.act_uid = t.act_uid AND d.chr_uid = t.chr_uid AND d.msunt_uid = t.msunt_uid
WHERE d.fraction = 'dissolved' AND t.fraction = 'total' AND d.value > t.value
