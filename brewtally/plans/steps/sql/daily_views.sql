SELECT date, store_code, sum(viewing)::BIGINT AS viewing
FROM viewing_table WHERE date IS NOT NULL GROUP BY ALL
