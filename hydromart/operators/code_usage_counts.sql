-- Uses of each code key as stored, with its snapshot value when known.
WITH used AS (
  SELECT 'monitoring_location_type' AS code_table, mltyp_uid AS code_uid FROM monitoring_location
  UNION ALL SELECT 'activity_type', actyp_uid FROM activity
  UNION ALL SELECT 'activity_media', acmed_uid FROM activity
  UNION ALL SELECT 'measurement_unit', msunt_uid FROM sample_result
  UNION ALL SELECT 'measurement_unit', msunt_uid FROM result_detect_quant_limit
  UNION ALL SELECT 'measurement_unit', msunt_uid FROM activity_metric
  UNION ALL SELECT 'result_status', ressta_uid FROM sample_result
  UNION ALL SELECT 'detection_quant_limit_type', dqltyp_uid FROM result_detect_quant_limit
  UNION ALL SELECT 'metric_type', mettyp_uid FROM activity_metric
),
codes AS (SELECT code_table, code_uid, min(code_value) AS code_value FROM ref_code
          WHERE origin = 'snapshot' AND code_uid IS NOT NULL GROUP BY code_table, code_uid)
SELECT u.code_table, u.code_uid, c.code_value, c.code_value IS NOT NULL AS known,
       CAST(count(*) AS BIGINT) AS uses
FROM used u LEFT JOIN codes c ON u.code_table = c.code_table AND u.code_uid = c.code_uid
WHERE u.code_uid IS NOT NULL
GROUP BY u.code_table, u.code_uid, c.code_value
