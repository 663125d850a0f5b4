SELECT member_id, company, university, grade, event_id FROM reservations
UNION ALL BY NAME SELECT action_type, member_id, company, university, grade FROM brochure_actions
