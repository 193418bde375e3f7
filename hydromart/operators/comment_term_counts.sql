-- Words of lab comments with the number of results and occurrences.
WITH cur_res AS (
  SELECT *, CASE WHEN regexp_full_match(trim(res_measure, E' \t\n\r\f\x0B'),
                 '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(res_measure, E' \t\n\r\f\x0B') AS DOUBLE) END AS value
  FROM sample_result
  QUALIFY row_number() OVER (PARTITION BY res_uid ORDER BY res_last_change DESC) = 1
),
t AS (SELECT res_uid, unnest(regexp_extract_all(lower(res_lab_comment), '[\p{L}\p{Nd}]+')) AS term
      FROM cur_res WHERE res_lab_comment IS NOT NULL)
SELECT term, CAST(count(DISTINCT res_uid) AS BIGINT) AS results, CAST(count(*) AS BIGINT) AS occurrences
FROM t GROUP BY term
