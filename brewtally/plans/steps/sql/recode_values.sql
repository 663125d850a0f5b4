SELECT meetup_type, count(*) AS row_count,
    CASE meetup_type WHEN 'オンラインMeetup' THEN 'オンライン' WHEN 'Meetup (店舗開催)' THEN '対面'
        ELSE meetup_type END AS recoded
FROM reservations GROUP BY meetup_type
