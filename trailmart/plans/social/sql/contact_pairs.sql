-- Pairs of users with a direct message.
SELECT least(sender, recipient) AS u1, greatest(sender, recipient) AS u2,
       count(*) FILTER (sender < recipient) AS sent_by_u1, count(*) FILTER (sender > recipient) AS sent_by_u2,
       min(datetime) AS first_message, max(datetime) AS last_message
FROM @direct_messages
GROUP BY ALL
