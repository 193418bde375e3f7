-- One current version per result with its number of distinct versions.
SELECT r.*, CAST(v.versions AS INTEGER) AS versions
FROM (SELECT * FROM sample_result
      QUALIFY row_number() OVER (PARTITION BY res_uid ORDER BY res_last_change DESC) = 1) r
JOIN (SELECT res_uid, count(DISTINCT res_last_change) AS versions FROM sample_result GROUP BY res_uid) v
  ON r.res_uid = v.res_uid
