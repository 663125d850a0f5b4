SELECT * REPLACE (@time(r.event_date)::DATE AS event_date),
    list_filter([
        CASE WHEN r.event_date IS NOT NULL AND @time(r.event_date) IS NULL THEN 'event_date' END,
        CASE WHEN event_id IS NULL THEN 'event_id' END,
        CASE WHEN member_id IS NULL THEN 'member_id' END
    ], lambda name: name IS NOT NULL) AS bad_columns
FROM reservations r
WHERE origin <> 'live' OR NOT EXISTS (SELECT 1 FROM excluded_sessions x WHERE x.event_id = r.event_id)
