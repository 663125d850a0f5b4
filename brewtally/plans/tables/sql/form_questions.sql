WITH breaks AS (
    SELECT item_no, regexp_extract(title, '[0-9０-９]+') AS digits FROM form_items WHERE is_page_break
)
SELECT q.item_no, q.question_item.question.question_id AS question_id, q.title,
    coalesce(@whole(digits), 0) AS section
FROM form_items q ASOF LEFT JOIN breaks b ON q.item_no > b.item_no
WHERE NOT q.is_page_break AND q.question_item IS NOT NULL
