SELECT *, make_date(year(date) - (month(date) < 4)::INT, 4, 1) AS fiscal_start FROM day_bucket
