-- The ten channels with most subscribers in each city.
SELECT zone_id, row_number() OVER (PARTITION BY zone_id ORDER BY subscribers DESC, channel_id)::INT AS nth,
       channel_id, subscribers, subscribers / sum(subscribers) OVER (PARTITION BY channel_id)::DOUBLE AS local_share
FROM (
    SELECT city_name AS zone_id, s.channel_id, count(*) AS subscribers
    FROM @subscription_edges s JOIN @positions USING (user_id)
    GROUP BY ALL
)
QUALIFY nth <= 10
