-- Distinct dump pieces each export log names, with the first line naming them.
WITH s AS (SELECT log_id, feed, log_kind, log_name, string_split(body, E'\n') AS parts FROM log_file),
e AS (SELECT log_id, feed, log_kind, log_name, parts, generate_subscripts(parts, 1) AS i FROM s),
lines AS (
  SELECT log_id, feed, log_kind, log_name, CAST(i AS BIGINT) AS line_no,
         CASE WHEN ends_with(parts[i], E'\r') THEN left(parts[i], length(parts[i]) - 1)
              ELSE parts[i] END AS line
  FROM e WHERE NOT (i = len(parts) AND parts[i] = '')
),
names AS (
  SELECT feed, line_no, unnest(regexp_extract_all(line, feed || '_weekly_\d\d\.dmp')) AS file_name
  FROM lines WHERE log_kind = 'export'
)
SELECT feed, file_name, min(line_no) AS first_line_no FROM names GROUP BY feed, file_name
