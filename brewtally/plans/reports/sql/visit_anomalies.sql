WITH daily AS (
    SELECT date, store_code, count(connected_id) AS visit_du
    FROM store_calendar LEFT JOIN customer_days USING (store_code, date)
    WHERE @in_kpi_scope(store_code) GROUP BY ALL
), history AS (
    SELECT d.*, h.visit_du AS past, median(h.visit_du) OVER (PARTITION BY d.date, d.store_code) AS usual
    FROM (SELECT *, unnest(range(7, 57, 7))::INT AS back FROM daily) d
    JOIN daily h ON h.store_code = d.store_code AND h.date = d.date - back
)
SELECT date, store_code, visit_du, usual, median(abs(past - usual)) AS spread,
    if(visit_du > usual, 'high', 'low') AS direction
FROM history GROUP BY date, store_code, visit_du, usual
HAVING count(*) = 8 AND abs(visit_du - usual) > 5 * greatest(spread, 1)
