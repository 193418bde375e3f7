-- Warehouse activity-metric table: one row per metric with activity, station and codes.
WITH act AS (
  SELECT * FROM activity
  QUALIFY row_number() OVER (PARTITION BY act_uid ORDER BY act_last_change DESC) = 1
),
site AS (SELECT mloc_uid, min(mloc_id) AS site_id FROM monitoring_location
         WHERE mloc_uid IS NOT NULL GROUP BY mloc_uid),
mt AS (SELECT code_uid, min(code_value) AS v FROM ref_code
       WHERE origin = 'snapshot' AND code_table = 'metric_type' AND code_uid IS NOT NULL
       GROUP BY code_uid),
un AS (SELECT code_uid, min(code_value) AS v FROM ref_code
       WHERE origin = 'snapshot' AND code_table = 'measurement_unit' AND code_uid IS NOT NULL
       GROUP BY code_uid)
SELECT m.actmet_uid, CAST(3 AS INTEGER) AS data_source_id, m.act_uid, a.act_id, s.site_id,
       mt.v AS metric_type, m.actmet_value, m.actmet_score, un.v AS unit
FROM activity_metric m
LEFT JOIN act a ON m.act_uid = a.act_uid
LEFT JOIN site s ON a.mloc_uid = s.mloc_uid
LEFT JOIN mt ON m.mettyp_uid = mt.code_uid
LEFT JOIN un ON m.msunt_uid = un.code_uid
