-- Current activities that look like the same visit entered twice.
WITH cur_act AS (
  SELECT * FROM activity
  QUALIFY row_number() OVER (PARTITION BY act_uid ORDER BY act_last_change DESC) = 1
)
SELECT mloc_uid, act_start_time, actyp_uid, acmed_uid, CAST(count(*) AS BIGINT) AS n,
       min(act_uid) AS keep_uid, list_sort(list(act_uid)) AS act_uids
FROM cur_act WHERE mloc_uid IS NOT NULL
GROUP BY mloc_uid, act_start_time, actyp_uid, acmed_uid HAVING count(*) >= 2
