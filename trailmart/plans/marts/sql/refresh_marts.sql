-- Control totals of the marts as built with the city file.
SELECT * FROM @control_totals[geo_cities=city_file_rows]
