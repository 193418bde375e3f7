-- Stations with implausible coordinates and the first flag that applies.
WITH l AS (SELECT * FROM monitoring_location WHERE mloc_uid IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY mloc_uid) = 1),
f AS (SELECT mloc_uid, mloc_id AS site_id, latitude, longitude,
        CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
             WHEN latitude = 0 AND longitude = 0 THEN 'zero'
             WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'out_of_range'
             WHEN upper(trim(country_cd)) IN ('US', 'CA', 'MX') AND latitude < 0 AND longitude > 0 THEN 'swapped'
             WHEN upper(trim(country_cd)) IN ('US', 'CA', 'MX') AND latitude >= 0 AND longitude > 0 THEN 'positive_longitude'
        END AS flag FROM l)
SELECT * FROM f WHERE flag IS NOT NULL
