-- The routes that a batch job finds.
SELECT * FROM @travel_routes
