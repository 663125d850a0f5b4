SELECT * FROM shift_report_table AS shown("responseId", "timestamp", "店舗番号", "店舗",
    "スタッフナンバー", "スタッフ名", "シフトイン日時", "接客数", "対象数", "未告知数", "誘致数")
