WITH firsts AS (
    SELECT *, count(*) OVER copies - 1 AS extras FROM checked_orders WHERE len(bad_columns) = 0
    WINDOW copies AS (PARTITION BY connected_id, order_id, ordered_at, origin = 'live')
    QUALIFY seq = min(seq) OVER copies
), compared AS (
    SELECT ordered_at::DATE AS date, bool_or(origin = 'live') AS live,
        bool_or(origin <> 'live') AS archived, sum(extras) AS extras,
        count(DISTINCT [store, customer_group, university, grade, graduation_year, faculty,
            order_type, drink]) AS variants
    FROM firsts GROUP BY connected_id, order_id, ordered_at
)
SELECT date, count(*) FILTER (NOT live) AS archive_only, count(*) FILTER (NOT archived) AS live_only,
    count(*) FILTER (live AND archived AND variants = 1) AS both_same,
    count(*) FILTER (variants = 2) AS both_differ, sum(extras)::BIGINT AS extra_copies,
    live_only = 0 AND both_differ = 0 AS fully_archived
FROM compared GROUP BY date
