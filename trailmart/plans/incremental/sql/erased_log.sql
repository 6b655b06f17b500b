-- The log without the events of users who asked to be forgotten, and without their ids in the other events.
WITH gone AS (SELECT user_id FROM geo_erasures WHERE user_id IS NOT NULL)
SELECT * REPLACE (CASE WHEN event IS NOT NULL THEN {
    user: event.user,
    reaction_from: if(event.reaction_from IN (FROM gone), NULL, event.reaction_from),
    subscription_user: if(event.subscription_user IN (FROM gone), NULL, event.subscription_user),
    message_from: if(event.message_from::VARCHAR IN (FROM gone), NULL, event.message_from),
    message_to: if(event.message_to::VARCHAR IN (FROM gone), NULL, event.message_to),
    datetime: event.datetime, channel_id: event.channel_id, subscription_channel: event.subscription_channel
} END AS event)
FROM geo_events ANTI JOIN gone
    ON user_id = coalesce(event.user, event.reaction_from, event.subscription_user, event.message_from::VARCHAR)
