SELECT response_id,
    CASE WHEN len(bad_columns) > 0 THEN 'rejected' WHEN shift_in_at IS NULL THEN 'bad_shift'
        WHEN winner <> response_id THEN 'superseded'
        WHEN shift_in_at > submitted_at THEN 'future_shift' ELSE 'kept' END AS outcome,
    CASE WHEN outcome = 'superseded' THEN winner END AS replaced_by, copies,
    outcome NOT IN ('rejected', 'bad_shift') AND lacks_year AS year_inferred
FROM (
    SELECT *, first_value(response_id) OVER (
        PARTITION BY len(bad_columns) > 0, staff_number, shift_in_at
        ORDER BY sent_at DESC, response_id DESC) AS winner
    FROM checked_responses
)
