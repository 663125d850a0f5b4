SELECT store_code, store, question_id, item_no, title
FROM stores JOIN store_questions USING (store_code)
