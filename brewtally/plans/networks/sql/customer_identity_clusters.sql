WITH RECURSIVE links AS (
    SELECT DISTINCT connected_id, member_id FROM reservations
    WHERE connected_id <> 'U0000000000' AND member_id IS NOT NULL
), related AS (
    SELECT connected_id, connected_id AS other FROM links
    UNION
    SELECT r.connected_id, b.connected_id
    FROM related r JOIN links a ON a.connected_id = r.other JOIN links b USING (member_id)
), people AS (SELECT connected_id, min(other) AS person_id FROM related GROUP BY connected_id)
SELECT connected_id, person_id, customer_ids, member_ids FROM people JOIN (
    SELECT person_id, count(DISTINCT connected_id) AS customer_ids,
        count(DISTINCT member_id) AS member_ids
    FROM people JOIN links USING (connected_id) GROUP BY person_id
) USING (person_id)
