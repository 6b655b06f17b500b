-- A full rebuild of the zone mart over the merged log.
SELECT * FROM @zone_mart[geo_events=merged_log]
