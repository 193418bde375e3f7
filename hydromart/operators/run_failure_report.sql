-- Per run log: steps started and ended, the failed step and the first error line.
WITH s AS (SELECT log_id, feed, log_kind, log_name, string_split(body, E'\n') AS parts FROM log_file),
e AS (SELECT log_id, feed, log_kind, log_name, parts, generate_subscripts(parts, 1) AS i FROM s),
lines AS (
  SELECT log_id, feed, log_kind, log_name, CAST(i AS BIGINT) AS line_no,
         CASE WHEN ends_with(parts[i], E'\r') THEN left(parts[i], length(parts[i]) - 1)
              ELSE parts[i] END AS line
  FROM e WHERE NOT (i = len(parts) AND parts[i] = '')
),
ev AS (
  SELECT log_id, feed, r.a AS step, r.b AS phase,
         strptime(r.c, '%Y-%m-%d %H:%M:%S.%f')
           - to_minutes(CAST((CASE WHEN r.d = '-' THEN -1 ELSE 1 END)
                             * (CAST(r.e AS INTEGER) * 60 + CAST(r.f AS INTEGER)) AS BIGINT)) AS at_utc
  FROM (SELECT log_id, feed,
               regexp_extract(line, '^(.*) (start|end) time: (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}) ([+-])(\d{2}):(\d{2})$', ['a', 'b', 'c', 'd', 'e', 'f']) AS r
        FROM lines
        WHERE log_kind = 'run' AND regexp_full_match(line, '^(.*) (start|end) time: (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}) ([+-])(\d{2}):(\d{2})$')) x
),
steps AS (
  SELECT log_id, feed, step,
         min(CASE WHEN phase = 'start' THEN at_utc END) AS started_at,
         max(CASE WHEN phase = 'end' THEN at_utc END) AS ended_at
  FROM ev GROUP BY log_id, feed, step
  HAVING min(CASE WHEN phase = 'start' THEN at_utc END) IS NOT NULL
),
tagged AS (
  SELECT log_id, line_no, CASE
    WHEN regexp_matches(line, '.*ORA-') THEN 1
    WHEN regexp_matches(line, '.*SP2-') THEN 2
    WHEN regexp_matches(line, '.Warning: Package Body created with compilation errors.') THEN 3
    WHEN regexp_matches(line, '.Usage 1: sqlplus -H | -V') THEN 4
    WHEN regexp_matches(line, '.sqlplus: error') THEN 5
    WHEN regexp_matches(line, '.Permission denied') THEN 6 END AS rule_id
  FROM lines WHERE log_kind = 'run'
),
first_err AS (
  SELECT log_id, min(line_no) AS line_no, arg_min(rule_id, line_no) AS rule_id
  FROM tagged WHERE rule_id IS NOT NULL GROUP BY log_id
),
per_log AS (
  SELECT log_id, count(*) AS started, count(ended_at) AS ended,
         arg_max(CASE WHEN ended_at IS NULL THEN step END,
                 CASE WHEN ended_at IS NULL THEN started_at END) AS failed_step
  FROM steps GROUP BY log_id
)
SELECT l.log_id, l.feed, CAST(coalesce(p.started, 0) AS INTEGER) AS steps_started,
       CAST(coalesce(p.ended, 0) AS INTEGER) AS steps_ended, p.failed_step,
       f.line_no AS first_error_line_no, CAST(f.rule_id AS INTEGER) AS first_error_rule,
       (p.failed_step IS NULL AND f.line_no IS NULL) AS finished
FROM log_file l LEFT JOIN per_log p ON l.log_id = p.log_id
LEFT JOIN first_err f ON l.log_id = f.log_id
WHERE l.log_kind = 'run'
