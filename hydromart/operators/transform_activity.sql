-- Warehouse activity table: current activities with station, type, media and UTC start.
WITH act AS (
  SELECT * FROM activity
  QUALIFY row_number() OVER (PARTITION BY act_uid ORDER BY act_last_change DESC) = 1
),
site AS (SELECT mloc_uid, min(mloc_id) AS site_id FROM monitoring_location
         WHERE mloc_uid IS NOT NULL GROUP BY mloc_uid),
typ AS (SELECT code_uid, min(code_value) AS v FROM ref_code
        WHERE origin = 'snapshot' AND code_table = 'activity_type' AND code_uid IS NOT NULL
        GROUP BY code_uid),
med AS (SELECT code_uid, min(code_value) AS v FROM ref_code
        WHERE origin = 'snapshot' AND code_table = 'activity_media' AND code_uid IS NOT NULL
        GROUP BY code_uid),
tz AS (SELECT tmzone_uid, min(tmzone_cd) AS cd, min(utc_offset_minutes) AS off
       FROM time_zone GROUP BY tmzone_uid)
SELECT a.act_uid, CAST(3 AS INTEGER) AS data_source_id, a.act_id, a.org_uid, a.mloc_uid,
       s.site_id, typ.v AS activity_type, med.v AS media, a.act_start_time AS start_local,
       tz.cd AS start_zone, a.act_start_time - to_minutes(CAST(tz.off AS BIGINT)) AS start_utc
FROM act a
LEFT JOIN site s ON a.mloc_uid = s.mloc_uid
LEFT JOIN typ ON a.actyp_uid = typ.code_uid
LEFT JOIN med ON a.acmed_uid = med.code_uid
LEFT JOIN tz ON a.tmzone_uid_start_time = tz.tmzone_uid
