-- Events whose nearest city differs between the dictionary and the city file.
SELECT DISTINCT event_id, o.user_id, o.city_name AS old_city, n.city_name AS new_city
FROM @tagged_events o JOIN @tagged_events[geo_cities=city_file_rows] n USING (event_id)
WHERE o.city_name <> n.city_name
