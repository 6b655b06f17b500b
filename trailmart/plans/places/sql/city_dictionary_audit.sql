-- Each dictionary row with each of its issues, by comparing it with all other rows.
WITH entries AS (
    SELECT *, coalesce(lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180, false) AS located FROM geo_cities
), nearest AS (
    SELECT event_id, min({km: KM(e.lat, e.lon, c.lat, c.lng), lat: c.lat, lng: c.lng}) AS site
    FROM @located_events e, entries c WHERE located GROUP BY event_id
), counted AS (
    SELECT *, (SELECT count(*) FROM geo_events JOIN nearest USING (event_id)
               WHERE site.lat = a.lat AND site.lng = a.lng) AS events
    FROM entries a
), checked AS (
    SELECT id, city, lat, lng, timezone, unnest([
        if(city IS NULL, 'no_name', NULL),
        if(located, NULL, 'no_point'),
        if(timezone IN (SELECT name FROM pg_timezone_names()), NULL, 'no_clock'),
        (SELECT 'repeated' FROM entries b
         WHERE (b.city, b.lat, b.lng, b.timezone) IS NOT DISTINCT FROM (a.city, a.lat, a.lng, a.timezone)
         HAVING count(*) > 1),
        (SELECT DISTINCT 'shared_point' FROM entries b
         WHERE a.located AND b.lat = a.lat AND b.lng = a.lng
           AND (b.city, b.timezone) IS DISTINCT FROM (a.city, a.timezone)),
        (SELECT DISTINCT 'several_points' FROM entries b
         WHERE a.located AND b.located AND b.city = a.city AND (b.lat <> a.lat OR b.lng <> a.lng)),
        if(located AND events = 0, 'no_events', NULL)]) AS issue, events
    FROM counted a
)
SELECT * FROM checked WHERE issue IS NOT NULL
