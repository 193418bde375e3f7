-- Characteristics reported in more than one unit.
WITH cur_res AS (
  SELECT *, CASE WHEN regexp_full_match(trim(res_measure, E' \t\n\r\f\x0B'),
                 '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(res_measure, E' \t\n\r\f\x0B') AS DOUBLE) END AS value
  FROM sample_result
  QUALIFY row_number() OVER (PARTITION BY res_uid ORDER BY res_last_change DESC) = 1
),
c AS (SELECT chr_uid, msunt_uid, count(*) AS results FROM cur_res GROUP BY chr_uid, msunt_uid),
w AS (SELECT *, count(*) OVER (PARTITION BY chr_uid) AS units, sum(results) OVER (PARTITION BY chr_uid) AS total,
             row_number() OVER (PARTITION BY chr_uid ORDER BY results DESC, msunt_uid ASC NULLS LAST) = 1 AS is_main
      FROM c),
un AS (SELECT code_uid, min(code_value) AS v FROM ref_code WHERE origin = 'snapshot'
       AND code_table = 'measurement_unit' AND code_uid IS NOT NULL GROUP BY code_uid),
ch AS (SELECT chr_uid, min(chr_name) AS chr_name FROM characteristic GROUP BY chr_uid)
SELECT w.chr_uid, ch.chr_name, w.msunt_uid, un.v AS unit, CAST(w.results AS BIGINT) AS results,
       w.results / w.total AS share, w.is_main
FROM w LEFT JOIN ch ON w.chr_uid = ch.chr_uid LEFT JOIN un ON w.msunt_uid = un.code_uid
WHERE w.units >= 2
