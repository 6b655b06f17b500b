-- The usable rows of the city file.
SELECT * FROM @usable_cities[geo_cities=city_file_rows]
