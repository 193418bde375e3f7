-- Status changes between consecutive versions of results.
WITH v AS (SELECT * FROM sample_result
           QUALIFY row_number() OVER (PARTITION BY res_uid, res_last_change) = 1),
p AS (SELECT res_uid,
             lag(ressta_uid) OVER w AS f, ressta_uid AS t,
             lag(res_measure) OVER w AS m0, res_measure AS m1,
             lag(res_last_change) OVER w AS prev
      FROM v WINDOW w AS (PARTITION BY res_uid ORDER BY res_last_change)),
names AS (SELECT code_uid, min(code_value) AS v FROM ref_code
          WHERE origin = 'snapshot' AND code_table = 'result_status' AND code_uid IS NOT NULL
          GROUP BY code_uid)
SELECT coalesce(a.v, CAST(p.f AS VARCHAR)) AS from_status, coalesce(b.v, CAST(p.t AS VARCHAR)) AS to_status,
       CAST(count(*) AS BIGINT) AS transitions, CAST(count(DISTINCT p.res_uid) AS BIGINT) AS results,
       CAST(count(*) FILTER (WHERE m0 IS DISTINCT FROM m1) AS BIGINT) AS measure_changed
FROM p LEFT JOIN names a ON p.f = a.code_uid LEFT JOIN names b ON p.t = b.code_uid
WHERE p.prev IS NOT NULL
GROUP BY 1, 2
