-- Stations, activities, results and rejected share per organisation and year.
WITH cur_act AS (
  SELECT * FROM activity
  QUALIFY row_number() OVER (PARTITION BY act_uid ORDER BY act_last_change DESC) = 1
), cur_res AS (
  SELECT *, CASE WHEN regexp_full_match(trim(res_measure, E' \t\n\r\f\x0B'),
                 '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(res_measure, E' \t\n\r\f\x0B') AS DOUBLE) END AS value
  FROM sample_result
  QUALIFY row_number() OVER (PARTITION BY res_uid ORDER BY res_last_change DESC) = 1
),
rej AS (SELECT code_uid FROM (SELECT code_uid, min(code_value) AS v FROM ref_code WHERE origin = 'snapshot'
        AND code_table = 'result_status' AND code_uid IS NOT NULL GROUP BY code_uid) WHERE v = 'Rejected'),
pa AS (SELECT act_uid, count(*) AS n, count(*) FILTER (WHERE ressta_uid IN (SELECT code_uid FROM rej)) AS x
       FROM cur_res GROUP BY act_uid),
g AS (SELECT a.org_uid, CAST(year(a.act_start_time) AS INTEGER) AS year,
             count(DISTINCT a.mloc_uid) AS stations, count(*) AS activities,
             coalesce(sum(pa.n), 0) AS results, coalesce(sum(pa.x), 0) AS rejected
      FROM cur_act a LEFT JOIN pa ON a.act_uid = pa.act_uid GROUP BY 1, 2)
SELECT g.org_uid, o.org_id, g.year, CAST(g.stations AS BIGINT) AS stations,
       CAST(g.activities AS BIGINT) AS activities, CAST(g.results AS BIGINT) AS results,
       CASE WHEN g.results > 0 THEN g.rejected / g.results END AS rejected_share
FROM g LEFT JOIN (SELECT org_uid, min(org_id) AS org_id FROM organization GROUP BY org_uid) o
  ON g.org_uid = o.org_uid
