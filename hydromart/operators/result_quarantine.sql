-- Current results failing validation, with the reasons in check order.
WITH cur_res AS (
  SELECT *, CASE WHEN regexp_full_match(trim(res_measure, E' \t\n\r\f\x0B'),
                 '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(res_measure, E' \t\n\r\f\x0B') AS DOUBLE) END AS value
  FROM sample_result
  QUALIFY row_number() OVER (PARTITION BY res_uid ORDER BY res_last_change DESC) = 1
),
units AS (SELECT DISTINCT code_uid FROM ref_code WHERE origin = 'snapshot'
          AND code_table = 'measurement_unit' AND code_uid IS NOT NULL),
c AS (SELECT res_uid, res_measure, list_filter([
        CASE WHEN act_uid NOT IN (SELECT act_uid FROM activity WHERE act_uid IS NOT NULL) THEN 'unknown_activity' END,
        CASE WHEN chr_uid NOT IN (SELECT chr_uid FROM characteristic WHERE chr_uid IS NOT NULL) THEN 'unknown_characteristic' END,
        CASE WHEN msunt_uid IS NOT NULL AND msunt_uid NOT IN (SELECT code_uid FROM units) THEN 'unknown_unit' END,
        CASE WHEN value IS NOT NULL AND msunt_uid IS NULL THEN 'missing_unit' END,
        CASE WHEN res_measure IS NOT NULL AND trim(res_measure, E' \t\n\r\f\x0B') <> '' AND value IS NULL
              AND NOT regexp_full_match(trim(res_measure, E' \t\n\r\f\x0B'), '[<>]' || '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'unparsed_measure' END
      ], lambda x: x IS NOT NULL) AS reasons FROM cur_res)
SELECT * FROM c WHERE len(reasons) > 0
