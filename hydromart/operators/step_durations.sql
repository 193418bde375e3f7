-- Start, end and elapsed time of each refresh step in UTC, from the run logs.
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
)
SELECT log_id, feed, step, started_at, ended_at,
       date_diff('microsecond', started_at, ended_at) AS elapsed_us
FROM steps
