-- Per export log: complete, newer than the processed marker, job id and action.
WITH ex AS (SELECT * FROM log_file WHERE log_kind = 'export'),
marks AS (
  SELECT f.feed, max(f.modified_at) AS marked_at
  FROM file_listing f JOIN (SELECT DISTINCT feed, regexp_replace(log_name, '\.log$', '.ref') AS ref
                            FROM ex) r ON f.feed = r.feed AND f.file_name = r.ref
  WHERE f.side = 'local' GROUP BY f.feed
),
x AS (
  SELECT ex.feed, ex.modified_at AS log_modified_at, m.marked_at,
         contains(ex.body, 'successfully completed') AS complete,
         regexp_extract_all(ex.body, '\w+\s\d{1,2}\s\d{2}:\d{2}:\d{2}\s\d{4}')[-1] AS clock,
         len(regexp_extract_all(ex.body, ex.feed || '_weekly_\d\d\.dmp')) > 0 AS has_piece
  FROM ex LEFT JOIN marks m ON ex.feed = m.feed
),
y AS (SELECT *, complete AND (marked_at IS NULL OR log_modified_at > marked_at) AS is_new FROM x)
SELECT feed, log_modified_at, marked_at, complete, is_new,
       CASE WHEN is_new THEN clock END AS job_id,
       CASE WHEN NOT complete THEN 'error' WHEN NOT is_new THEN 'skip'
            WHEN clock IS NULL OR NOT has_piece THEN 'error' ELSE 'load' END AS action
FROM y
