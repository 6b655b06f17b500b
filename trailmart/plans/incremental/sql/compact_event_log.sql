-- The log's rows, events and load days by the month of the event and its type.
SELECT date_trunc('month', datetime)::DATE AS month, event_type, count(*) AS row_count,
       count(DISTINCT event_id) AS events, count(DISTINCT [date]) AS loads,
       min(datetime) AS first_time, max(datetime) AS last_time
FROM @flatten_events GROUP BY ALL
