-- Results far from their group's median in median absolute deviations.
WITH cur_res AS (
  SELECT *, CASE WHEN regexp_full_match(trim(res_measure, E' \t\n\r\f\x0B'),
                 '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(res_measure, E' \t\n\r\f\x0B') AS DOUBLE) END AS value
  FROM sample_result
  QUALIFY row_number() OVER (PARTITION BY res_uid ORDER BY res_last_change DESC) = 1
),
p AS (SELECT res_uid, chr_uid, msunt_uid, value FROM cur_res WHERE value IS NOT NULL AND msunt_uid IS NOT NULL),
m AS (SELECT chr_uid, msunt_uid, count(*) AS n, median(value) AS med FROM p GROUP BY 1, 2),
d AS (SELECT m.chr_uid, m.msunt_uid, median(abs(p.value - m.med)) AS mad
      FROM p JOIN m ON p.chr_uid = m.chr_uid AND p.msunt_uid = m.msunt_uid GROUP BY 1, 2)
SELECT p.res_uid, p.chr_uid, p.msunt_uid, p.value, m.med, d.mad, abs(p.value - m.med) / d.mad AS score
FROM p JOIN m ON p.chr_uid = m.chr_uid AND p.msunt_uid = m.msunt_uid
JOIN d ON p.chr_uid = d.chr_uid AND p.msunt_uid = d.msunt_uid
WHERE m.n >= 10 AND d.mad > 0 AND abs(p.value - m.med) > 5 * d.mad
