SELECT acted_at, count(*) AS row_count, @time(acted_at) AS read_as
FROM brochure_actions GROUP BY acted_at
