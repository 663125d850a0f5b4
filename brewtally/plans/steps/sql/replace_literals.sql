SELECT university, count(*) AS row_count,
    replace(replace(replace(university, ' /', ''), '大学 ', '大学'), 'その他 ', 'その他') AS repaired
FROM drink_orders GROUP BY university
