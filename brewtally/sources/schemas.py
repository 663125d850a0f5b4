"""Schemas for the raw feeds, and mappings from column names to source file headers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col

# Column name -> header used by the point-of-sale system, booking system or spreadsheet.
ORDER_HEADERS = {
    "connected_id": "結合ID",
    "order_id": "オーダーID",
    "store": "店舗名",
    "customer_group": "グループ",
    "university": "大学/キャンパス",
    "grade": "学年",
    "graduation_year": "卒年",
    "faculty": "学部・学科",
    "order_type": "タイプ",
    "ordered_at": "登録日",
    "drink": "ドリンク",
}
RESERVATION_HEADERS = {
    "event_id": "予約ID",
    "event_date": "イベント日",
    "event_time": "イベント時間",
    "attend_status": "参加可否",
    "cancel_note": "キャンセル有無",
    "pickup": "注力可否",
    "club_id": "部活ID",
    "connected_id": "結合ID",
    "member_id": "会員ID",
    "store": "店舗名",
    "company": "企業名",
    "meetup_type": "開催形式",
    "reservation_reason": "予約したきっかけ",
    "grade": "学年",
    "enrollment_year_month": "入学年月",
    "reservation_day": "予約日",
    "graduation_year_month": "卒業年月",
    "university": "大学",
    "study_field": "文理",
    "faculty": "学部",
    "major": "専攻",
    "gender": "性別",
    "hometown": "出身地",
    "satisfaction": "満足度",
    "reservation_way": "参加経由",
}
SESSION_HEADERS = {
    "event_id": "予約ID",
    "event_date": "予約日",
    "start_time": "開始時間",
    "end_time": "終了時間",
    "company": "お客様企業名",
    "store": "店舗名",
    "session_status": "開催状態",
    "event_type": "予約形態",
    "company_attendance": "企業様人数",
    "student_attendance_max": "学生参加枠",
    "target_year": "対象卒年(Meetup)",
    "meetup_type": "タイプ(Meetup)",
    "student_reserved": "学生予約人数",
    "student_attendance": "学生参加人数",
    "pickup": "注力可否",
    "created_at": "作成日",
    "canceled_at": "キャンセル日",
}
VIEW_HELPER_HEADERS = {
    "graduation_year": "卒業年度",
    "store_label": "店舗",
    "month_label": "月換算",
    "helper_a": "a",
    "helper_b": "b",
    "helper_c": "c",
}
VIEW_HEADERS = {
    "view_date": "日付",
    "viewing": "視聴完了数",
    "store": "店舗名",
    "store_code": "店舗番号",
    "video": "動画",
    **VIEW_HELPER_HEADERS,
}
BROCHURE_HEADERS = {
    "action_type": "アクション形態",
    "acted_at": "日時",
    "member_id": "会員ID",
    "company": "企業名",
    "store": "店舗名",
    "university": "大学",
    "faculty": "学部",
    "grade": "学年",
    "gender": "性別",
    "study_field": "文理区分",
}
DAILY_GOAL_HEADERS = {
    "store": "店舗名",
    "store_code": "店舗番号",
    "target_month": "目標月",
    "target_day": "目標日",
    "day_name": "曜日",
    "connection_key": "結合キー",
    "connection_number": "結合ナンバー",
    "total_goal": "総来店目標",
    "du_goal": "DU来店目標",
    "meetup_goal": "Meetup参加目標",
    "brochure_goal": "パンフレット目標",
    "viewing_goal": "視聴目標",
    "public_holiday": "祝日",
    "closed_day": "休日",
}
MONTHLY_GOAL_HEADERS = {
    "target_month": "目標月",
    "store_code": "店舗番号",
    "store": "store",
    "total_goal": "総来店目標_monthly",
    "du_goal": "DU来店目標_monthly",
    "meetup_goal": "Meetup目標_monthly",
    "brochure_goal": "パンフレット目標_monthly",
    "viewing_goal": "視聴目標_monthly",
}
EXCLUSION_HEADERS = {"event_id": "MeetupID"}
CLUB_HEADERS = {
    "club_id": "bukatsu_id",
    "club_name": "bukatsu",
    "goal_attendance": "goal_attendance",
}
STORE_HEADERS = {"store_code": "店舗番号", "store": "店舗名"}

# Source columns typed as integers in the raw feeds; all others are strings.
ID_COLUMNS = ("order_id", "event_id", "member_id", "store_code")

# `origin` is LIVE for rows of the sheet that is still being edited; all other rows are archived.
LIVE = "live"
ARCHIVE = "archive"
MONTHLY_GOAL_TAB = 0
DAILY_GOAL_TABS = (1, 2)


def _cells(names: Iterable[str]) -> str:
    return ", ".join(
        f"{name} {'bigint' if name in ID_COLUMNS else 'string'}" for name in names
    )


# Tables that store the path and contents of each delivered or exported file.
FILE_TABLES = ("inbox_files", "export_files")
FILE_SCHEMA = "file_path string, file_bytes binary"

_DELIVERY_SCHEMA = "seq bigint, origin string, file_name string"

# `seq` is the arrival sequence number. It is unique within a feed but does not follow event time.
FEED_SCHEMAS = {
    "drink_orders": f"{_DELIVERY_SCHEMA}, {_cells(ORDER_HEADERS)}",
    "reservations": f"{_DELIVERY_SCHEMA}, {_cells(RESERVATION_HEADERS)}",
    "company_sessions": f"{_DELIVERY_SCHEMA}, {_cells(SESSION_HEADERS)}",
    "excluded_sessions": _cells(EXCLUSION_HEADERS),
    "clubs": f"seq bigint, {_cells(CLUB_HEADERS)}",
    "video_views": f"seq bigint, {_cells(VIEW_HEADERS)}",
    "brochure_actions": f"seq bigint, {_cells(BROCHURE_HEADERS)}",
    "store_goals": f"seq bigint, tab_no int, {_cells(DAILY_GOAL_HEADERS)}",
    "stores": _cells(STORE_HEADERS),
    "form_items": (
        "item_no bigint, title string, is_page_break boolean,"
        " question_item struct<question: struct<question_id: string>>"
    ),
    "form_responses": (
        "response_id string, create_time string,"
        " answers array<struct<question_id: string, text_answers: array<string>>>"
    ),
    **dict.fromkeys(FILE_TABLES, FILE_SCHEMA),
}


def is_live() -> Column:
    return col("origin").eqNullSafe(LIVE)
