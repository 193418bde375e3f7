-- Per feed: export age, processed-marker lag, pieces named and pieces landed.
WITH s AS (SELECT log_id, feed, log_kind, log_name, string_split(body, E'\n') AS parts FROM log_file),
e AS (SELECT log_id, feed, log_kind, log_name, parts, generate_subscripts(parts, 1) AS i FROM s),
lines AS (
  SELECT log_id, feed, log_kind, log_name, CAST(i AS BIGINT) AS line_no,
         CASE WHEN ends_with(parts[i], E'\r') THEN left(parts[i], length(parts[i]) - 1)
              ELSE parts[i] END AS line
  FROM e WHERE NOT (i = len(parts) AND parts[i] = '')
),
ex AS (SELECT * FROM log_file WHERE log_kind = 'export'),
marks AS (
  SELECT f.feed, max(f.modified_at) AS marked_at
  FROM file_listing f JOIN (SELECT DISTINCT feed, regexp_replace(log_name, '\.log$', '.ref') AS ref
                            FROM ex) r ON f.feed = r.feed AND f.file_name = r.ref
  WHERE f.side = 'local' GROUP BY f.feed
),
pieces AS (
  SELECT feed, file_name FROM (
    SELECT feed, unnest(regexp_extract_all(line, feed || '_weekly_\d\d\.dmp')) AS file_name
    FROM lines WHERE log_kind = 'export') GROUP BY feed, file_name
),
landed AS (SELECT DISTINCT feed, file_name FROM file_listing WHERE side = 'local'),
counts AS (
  SELECT p.feed, count(*) AS named, count(l.file_name) AS landed
  FROM pieces p LEFT JOIN landed l ON p.feed = l.feed AND p.file_name = l.file_name
  GROUP BY p.feed
)
SELECT ex.feed, ex.modified_at AS log_modified_at, m.marked_at,
       CAST(floor(date_diff('microsecond', ex.modified_at, TIMESTAMP '2026-11-29 02:00:00') / 3600000000.0) AS BIGINT) AS export_age_hours,
       CAST(floor(date_diff('microsecond', m.marked_at, ex.modified_at) / 3600000000.0) AS BIGINT) AS lag_hours,
       CAST(coalesce(c.named, 0) AS BIGINT) AS pieces_named,
       CAST(coalesce(c.landed, 0) AS BIGINT) AS pieces_landed
FROM ex LEFT JOIN marks m ON ex.feed = m.feed LEFT JOIN counts c ON ex.feed = c.feed
