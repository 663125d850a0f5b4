SELECT month, store_code, coalesce(viewing, 0) AS viewing,
    coalesce(brochure_distribution, 0) AS brochure_distribution
FROM monthly_views FULL JOIN monthly_brochures USING (month, store_code)
