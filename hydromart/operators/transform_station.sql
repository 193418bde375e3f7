-- Warehouse station table: one row per monitoring location with its lookups.
WITH loc AS (
  SELECT * FROM monitoring_location WHERE mloc_uid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mloc_uid) = 1
),
org AS (SELECT org_uid, min(org_id) AS org_id, min(org_name) AS org_name
        FROM organization WHERE org_uid IS NOT NULL GROUP BY org_uid),
st AS (SELECT code_uid, min(code_value) AS site_type FROM ref_code
       WHERE origin = 'snapshot' AND code_table = 'monitoring_location_type'
         AND code_uid IS NOT NULL GROUP BY code_uid)
SELECT l.mloc_uid, CAST(3 AS INTEGER) AS data_source_id, l.mloc_id AS site_id, l.org_uid,
       o.org_id, o.org_name, st.site_type, l.country_cd,
       CASE WHEN l.st_fips_cd IS NULL THEN NULL ELSE lpad(l.st_fips_cd, 2, '0') END AS state_cd,
       l.cnty_fips_cd, l.huc_code, l.latitude, l.longitude
FROM loc l LEFT JOIN org o ON l.org_uid = o.org_uid
LEFT JOIN st ON l.mltyp_uid = st.code_uid
