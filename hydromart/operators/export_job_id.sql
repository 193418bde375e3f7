-- Job id of each export log: the last clock string in the body by position.
WITH m AS (
  SELECT log_id, feed,
         regexp_extract_all(body, '\w+\s\d{1,2}\s\d{2}:\d{2}:\d{2}\s\d{4}') AS clocks
  FROM log_file WHERE log_kind = 'export'
)
SELECT log_id, feed, clocks[-1] AS job_id,
       try_strptime(clocks[-1], '%b %d %H:%M:%S %Y') AS job_time
FROM m WHERE len(clocks) > 0
