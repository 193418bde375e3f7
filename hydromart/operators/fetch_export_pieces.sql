-- Landing plan of the feeds to load: stale pieces, pieces to fetch, pieces missing remotely.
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
  SELECT ex.feed,
         contains(ex.body, 'successfully completed')
           AND (m.marked_at IS NULL OR ex.modified_at > m.marked_at) AS is_new,
         regexp_extract_all(ex.body, '\w+\s\d{1,2}\s\d{2}:\d{2}:\d{2}\s\d{4}')[-1] AS clock,
         len(regexp_extract_all(ex.body, ex.feed || '_weekly_\d\d\.dmp')) > 0 AS has_piece
  FROM ex LEFT JOIN marks m ON ex.feed = m.feed
),
feeds AS (SELECT feed FROM det WHERE is_new AND clock IS NOT NULL AND has_piece),
listing AS (SELECT DISTINCT * FROM file_listing WHERE feed IN (SELECT feed FROM feeds)),
loc AS (SELECT feed, file_name, max(modified_at) AS at, max(size_bytes) AS size
        FROM listing WHERE side = 'local' GROUP BY feed, file_name),
rem AS (SELECT feed, file_name, max(modified_at) AS at, max(size_bytes) AS size
        FROM listing WHERE side = 'remote' GROUP BY feed, file_name),
listed AS (SELECT * FROM pieces WHERE feed IN (SELECT feed FROM feeds)),
stale AS (
  SELECT loc.feed, loc.file_name, 'delete' AS action FROM loc
  WHERE regexp_matches(loc.file_name, '.*_weekly_\d\d\.dmp')
    AND NOT EXISTS (SELECT 1 FROM listed p WHERE p.feed = loc.feed AND p.file_name = loc.file_name)
),
needed AS (
  SELECT p.feed, p.file_name,
         CASE WHEN r.at IS NULL THEN 'missing_remote'
              WHEN l.at IS NULL OR r.at > l.at OR r.size <> l.size THEN 'fetch' END AS action
  FROM listed p LEFT JOIN rem r ON p.feed = r.feed AND p.file_name = r.file_name
  LEFT JOIN loc l ON p.feed = l.feed AND p.file_name = l.file_name
)
SELECT feed, file_name, action,
       CASE WHEN action = 'fetch' THEN 'https://downloads.example.org/exports/' || file_name END AS url
FROM (SELECT * FROM stale UNION ALL SELECT * FROM needed WHERE action IS NOT NULL)
