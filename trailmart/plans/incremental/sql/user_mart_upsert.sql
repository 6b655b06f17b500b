-- A full rebuild of the user mart over the merged log.
SELECT * FROM @user_mart[geo_events=merged_log]
