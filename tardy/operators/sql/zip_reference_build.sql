-- zip_reference_build: reference result in DuckDB SQL over the raw tables.
WITH cleaned AS (
    SELECT DISTINCT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_lat AS lat, geolocation_lng AS lng,
        trim(regexp_replace(strip_accents(lower(geolocation_city)), '\s+', ' ', 'g')) AS city, geolocation_state AS state
    FROM geolocation
),
points AS (
    SELECT DISTINCT zip_code_prefix, lat, lng, lat BETWEEN -36 AND 6 AND lng BETWEEN -75 AND -34 AS sound FROM cleaned
),
located AS (
    SELECT zip_code_prefix, median(lat) FILTER (sound) AS latitude, median(lng) FILTER (sound) AS longitude,
        count(*) FILTER (sound) AS point_count, count(*) FILTER (NOT sound) AS outlier_count
    FROM points GROUP BY zip_code_prefix
),
cities AS (
    SELECT DISTINCT ON (zip_code_prefix) zip_code_prefix, city
    FROM (SELECT zip_code_prefix, city, count(*) AS n FROM cleaned GROUP BY ALL) ORDER BY zip_code_prefix, n DESC, city
),
states AS (
    SELECT DISTINCT ON (zip_code_prefix) zip_code_prefix, state
    FROM (SELECT zip_code_prefix, state, count(*) AS n FROM cleaned GROUP BY ALL) ORDER BY zip_code_prefix, n DESC, state
),
prefixes AS (
    SELECT zip_code_prefix FROM cleaned UNION SELECT customer_zip_code_prefix FROM shoppers UNION SELECT seller_zip_code_prefix FROM sellers
)
SELECT zip_code_prefix, latitude, longitude, city, state, coalesce(point_count, 0) AS point_count, coalesce(outlier_count, 0) AS outlier_count
FROM prefixes LEFT JOIN located USING (zip_code_prefix) LEFT JOIN cities USING (zip_code_prefix) LEFT JOIN states USING (zip_code_prefix)
