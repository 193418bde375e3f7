-- Log lines matching an error rule; the lowest matching rule wins.
WITH s AS (SELECT log_id, feed, log_kind, log_name, string_split(body, E'\n') AS parts FROM log_file),
e AS (SELECT log_id, feed, log_kind, log_name, parts, generate_subscripts(parts, 1) AS i FROM s),
lines AS (
  SELECT log_id, feed, log_kind, log_name, CAST(i AS BIGINT) AS line_no,
         CASE WHEN ends_with(parts[i], E'\r') THEN left(parts[i], length(parts[i]) - 1)
              ELSE parts[i] END AS line
  FROM e WHERE NOT (i = len(parts) AND parts[i] = '')
),
tagged AS (
  SELECT *, CASE
    WHEN regexp_matches(line, '.*ORA-') THEN 1
    WHEN regexp_matches(line, '.*SP2-') THEN 2
    WHEN regexp_matches(line, '.Warning: Package Body created with compilation errors.') THEN 3
    WHEN regexp_matches(line, '.Usage 1: sqlplus -H | -V') THEN 4
    WHEN regexp_matches(line, '.sqlplus: error') THEN 5
    WHEN regexp_matches(line, '.Permission denied') THEN 6 END AS rule_id
  FROM lines
)
SELECT log_id, feed, log_kind, line_no, CAST(rule_id AS INTEGER) AS rule_id, 'error' AS severity, line
FROM tagged WHERE rule_id IS NOT NULL
