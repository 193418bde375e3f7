-- Numeric value, censoring qualifier and kind of each current result's measure.
WITH cur_res AS (
  SELECT *, CASE WHEN regexp_full_match(trim(res_measure, E' \t\n\r\f\x0B'),
                 '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(res_measure, E' \t\n\r\f\x0B') AS DOUBLE) END AS value
  FROM sample_result
  QUALIFY row_number() OVER (PARTITION BY res_uid ORDER BY res_last_change DESC) = 1
),
p AS (SELECT res_uid, res_measure, res_detect_cond, value, trim(res_measure, E' \t\n\r\f\x0B') AS t FROM cur_res),
q AS (SELECT *, CASE WHEN regexp_full_match(t, '[<>]' || '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t[2:] AS DOUBLE) END AS cv FROM p)
SELECT res_uid, res_measure, coalesce(value, cv) AS value,
       CASE WHEN cv IS NOT NULL THEN t[1] END AS qualifier,
       CASE WHEN value IS NOT NULL THEN 'number'
            WHEN cv IS NOT NULL THEN 'censored'
            WHEN lower(t) = 'nd' OR (res_measure IS NULL AND res_detect_cond = 'Not Detected') THEN 'nondetect'
            WHEN res_measure IS NULL OR t = '' THEN 'missing'
            ELSE 'unparsed' END AS kind
FROM q
