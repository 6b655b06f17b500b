-- Rows and distinct users per grid cell at three zoom levels.
SELECT cells_per_degree, floor(lat * cells_per_degree)::INT AS cell_y, floor(lon * cells_per_degree)::INT AS cell_x,
       count(*) AS event_count, count(DISTINCT user_id) AS users
FROM @located_events, (VALUES (1), (8), (64)) levels(cells_per_degree)
GROUP BY ALL
