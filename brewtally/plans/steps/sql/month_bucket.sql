SELECT *, @month_of(date) AS month FROM day_bucket
