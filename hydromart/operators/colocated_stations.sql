-- Pairs of valid stations within 100 metres (brute force over all pairs).
WITH vs AS (
  SELECT mloc_uid, min(org_uid) AS org_uid, min(latitude) AS lat, min(longitude) AS lon
  FROM monitoring_location
  WHERE mloc_uid IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0)
  GROUP BY mloc_uid
),
pairs AS (
  SELECT a.mloc_uid AS a, b.mloc_uid AS b, a.org_uid AS oa, b.org_uid AS ob,
         2 * 6371008.8 * asin(sqrt(least(1.0,
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS d
  FROM vs a JOIN vs b ON a.mloc_uid <> b.mloc_uid
)
SELECT a AS mloc_uid_a, b AS mloc_uid_b, oa = ob AS same_org, d AS distance_m
FROM pairs WHERE a < b AND d <= 100
