-- Processed markers after loading every feed with a new complete export.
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
det AS (
  SELECT ex.feed, ex.modified_at,
         contains(ex.body, 'successfully completed')
           AND (m.marked_at IS NULL OR ex.modified_at > m.marked_at) AS is_new,
         regexp_extract_all(ex.body, '\w+\s\d{1,2}\s\d{2}:\d{2}:\d{2}\s\d{4}')[-1] AS clock,
         len(regexp_extract_all(ex.body, ex.feed || '_weekly_\d\d\.dmp')) > 0 AS has_piece
  FROM ex LEFT JOIN marks m ON ex.feed = m.feed
),
moved AS (SELECT feed, max(modified_at) AS marked_at FROM det
          WHERE is_new AND clock IS NOT NULL AND has_piece GROUP BY feed)
SELECT feed, marked_at FROM marks WHERE feed NOT IN (SELECT feed FROM moved)
UNION ALL
SELECT feed, marked_at FROM moved
