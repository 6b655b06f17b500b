-- Each user's position and its city.
SELECT * EXCLUDE (timezone) FROM @current_city
