-- One row per activity with the five core field measurements as columns.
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
x AS (SELECT r.act_uid, c.chr_name, r.value FROM cur_res r JOIN characteristic c ON r.chr_uid = c.chr_uid
      WHERE c.chr_name IN ('pH', 'Temperature, water', 'Dissolved oxygen (DO)', 'Specific conductance', 'Turbidity'))
SELECT x.act_uid, a.mloc_uid, a.act_start_time,
       avg(value) FILTER (WHERE chr_name = 'pH') AS ph,
       avg(value) FILTER (WHERE chr_name = 'Temperature, water') AS temperature,
       avg(value) FILTER (WHERE chr_name = 'Dissolved oxygen (DO)') AS dissolved_oxygen,
       avg(value) FILTER (WHERE chr_name = 'Specific conductance') AS conductance,
       avg(value) FILTER (WHERE chr_name = 'Turbidity') AS turbidity
FROM x JOIN cur_act a ON x.act_uid = a.act_uid GROUP BY x.act_uid, a.mloc_uid, a.act_start_time
