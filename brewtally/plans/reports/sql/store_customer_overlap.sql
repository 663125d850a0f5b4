WITH regulars AS (
    SELECT store_code, connected_id, count(*) OVER (PARTITION BY store_code) AS customers
    FROM clean_orders WHERE store_code IS NOT NULL AND connected_id IS NOT NULL GROUP BY 1, 2
)
SELECT a.store_code AS store_code_a, b.store_code AS store_code_b, a.customers AS customers_a,
    b.customers AS customers_b, count(*) AS shared_customers,
    count(*) / (a.customers + b.customers - count(*)) AS jaccard
FROM regulars a JOIN regulars b USING (connected_id)
WHERE a.store_code < b.store_code GROUP BY 1, 2, 3, 4
