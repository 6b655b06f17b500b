-- Control totals of marts rebuilt without the erased users, beside the row counts from before.
SELECT coalesce(b.mart, a.mart) AS dataset, coalesce(b.zone_id, a.zone_id) AS zone_id,
       coalesce(b.row_count, 0) AS rows_before, coalesce(a.row_count, 0) AS row_count, coalesce(a.total, 0) AS total
FROM @control_totals b
FULL JOIN @control_totals[geo_events=erased_log] a ON a.mart = b.mart AND a.zone_id IS NOT DISTINCT FROM b.zone_id
UNION ALL
SELECT 'log', NULL, (SELECT count(*) FROM geo_events), count(*),
       count(event.user) + count(event.reaction_from) + count(event.subscription_user)
       + count(event.message_from) + count(event.message_to)
FROM @erased_log
