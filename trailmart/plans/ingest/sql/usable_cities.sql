-- Dictionary rows with a name and a point on the globe.
SELECT city AS city_name, lat AS city_lat, lng AS city_lon, timezone AS city_timezone
FROM geo_cities
WHERE city IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
