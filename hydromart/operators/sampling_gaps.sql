-- Gaps of more than 365 days between consecutive sampling dates of a station.
WITH cur_act AS (
  SELECT * FROM activity
  QUALIFY row_number() OVER (PARTITION BY act_uid ORDER BY act_last_change DESC) = 1
),
d AS (SELECT DISTINCT mloc_uid, CAST(act_start_time AS DATE) AS d FROM cur_act
      WHERE mloc_uid IS NOT NULL AND CAST(act_start_time AS DATE) <> DATE '1900-01-01'),
g AS (SELECT mloc_uid, lag(d) OVER (PARTITION BY mloc_uid ORDER BY d) AS gap_start, d AS gap_end FROM d)
SELECT mloc_uid, gap_start, gap_end, CAST(gap_end - gap_start AS INTEGER) AS gap_days
FROM g WHERE gap_start IS NOT NULL AND gap_end - gap_start > 365
