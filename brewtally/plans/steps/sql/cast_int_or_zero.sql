SELECT invitation, count(*) AS row_count, coalesce(@whole(invitation), 0) AS read_as
FROM answers_to_columns GROUP BY invitation
