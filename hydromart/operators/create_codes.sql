-- Distinct codes in use with descriptions completed from partner data.
WITH cur_act AS (
  SELECT * FROM activity
  QUALIFY row_number() OVER (PARTITION BY act_uid ORDER BY act_last_change DESC) = 1
),
cur_res AS (
  SELECT * FROM sample_result
  QUALIFY row_number() OVER (PARTITION BY res_uid ORDER BY res_last_change DESC) = 1
),
loc AS (SELECT * FROM monitoring_location),
snapcode AS (SELECT code_table, code_uid, min(code_value) AS v FROM ref_code
             WHERE origin = 'snapshot' AND code_uid IS NOT NULL GROUP BY code_table, code_uid),
used AS (
  SELECT 'organization' AS code_type, org_id AS code_value, min(org_name) AS nm FROM organization
  WHERE org_uid IN (SELECT org_uid FROM loc) AND org_id IS NOT NULL GROUP BY org_id
  UNION ALL SELECT DISTINCT 'country', country_cd, NULL FROM loc WHERE country_cd IS NOT NULL
  UNION ALL SELECT DISTINCT 'state', lpad(st_fips_cd, 2, '0'), NULL FROM loc WHERE st_fips_cd IS NOT NULL
  UNION ALL SELECT DISTINCT 'county', lpad(st_fips_cd, 2, '0') || ':' || cnty_fips_cd, NULL FROM loc
    WHERE st_fips_cd IS NOT NULL AND cnty_fips_cd IS NOT NULL
  UNION ALL SELECT DISTINCT 'monitoring_location_type', s.v, NULL FROM loc
    JOIN snapcode s ON s.code_table = 'monitoring_location_type' AND s.code_uid = loc.mltyp_uid
  UNION ALL SELECT DISTINCT 'activity_media', s.v, NULL FROM cur_act
    JOIN snapcode s ON s.code_table = 'activity_media' AND s.code_uid = cur_act.acmed_uid
  UNION ALL SELECT DISTINCT 'characteristic', c.chr_name, NULL FROM cur_res
    JOIN characteristic c ON c.chr_uid = cur_res.chr_uid WHERE c.chr_name IS NOT NULL
),
partner AS (SELECT code_table, code_value, min(trim(description)) AS d FROM ref_code
            WHERE origin = 'partner' GROUP BY code_table, code_value),
snap AS (SELECT code_table, code_value, min(description) AS d FROM ref_code
         WHERE origin = 'snapshot' GROUP BY code_table, code_value)
SELECT u.code_type, u.code_value, coalesce(p.d, s.d, u.nm, u.code_value) AS description,
       p.code_table IS NOT NULL AS partner_described
FROM used u
LEFT JOIN partner p ON p.code_table = u.code_type AND p.code_value = u.code_value
LEFT JOIN snap s ON s.code_table = u.code_type AND s.code_value = u.code_value
