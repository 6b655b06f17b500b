-- Every row of the log with its user and its parsed time, in UTC.
WITH split AS (
    SELECT *, regexp_extract(
        trim(event.datetime, ' '),
        '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d+))?'
        || '(?:Z|([+-])((?:0\d|1[0-7]):[0-5]\d|18:00))?)?$',
        ['day', 'clock', 'fraction', 'sign', 'shift']) AS part
    FROM geo_events
)
SELECT event_id, event_type, lat, lon, date,
       coalesce(event.user, event.reaction_from, event.subscription_user, event.message_from::VARCHAR) AS user_id,
       CASE WHEN part.day >= '0001' THEN
           TRY_CAST(part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00:00') AS TIMESTAMP)
           + to_microseconds(rpad(part.fraction, 6, '0')::BIGINT)
           - to_minutes(CASE part.sign WHEN '' THEN 0 ELSE
                 (part.sign || '1')::INT * (60 * part.shift[1:2]::INT + part.shift[4:5]::INT) END)
       END AS datetime,
       event.channel_id, event.message_from, event.message_to, event.subscription_channel
FROM split
