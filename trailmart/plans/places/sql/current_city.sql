-- Each user's position and its city.
SELECT user_id, event_id, datetime, lat, lon, city_name AS act_city, city_timezone AS timezone FROM @positions
