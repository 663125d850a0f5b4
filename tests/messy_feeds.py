"""Generate random synthetic feeds with ties, duplicates, nulls and malformed values.

Values have low cardinality to force key collisions. Orders are skewed so that one customer
accounts for a third of them, and live rows are interleaved with archived rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.building import COMMON_QUESTIONS, STORE_CODES, page_break, question

BAD_TIMES = [
    *(
        "",
        " ",
        "不明",
        "2025-02-30",
        "2025-4-1 24:00",
        "2025-4-1 9:60",
        "2025-4-1 9:5:60",
        "2025-4/1",
    ),
    *(
        "1899-12-31",
        "2200-01-01",
        "2025-04-01\n",
        "2025-04-01  9:05",
        "２０２５-04-01",
        "2025-04",
    ),
    *(
        "2025-04-01T09:05:00Z",
        "2025-4-1 9",
        "2025-4-1 9:05.5",
        "13/1/2025",
        "\t2025-04-01",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        "",
        "なし",
        "1e3",
        "+1",
        "1.",
        ".5",
        "1,000",
        "NaN",
        "1234567890123",
        "\u30001",
        "1\n",
    ),
    *(" 3 ", "２", "１.５", "-2", "-0.5", "2.9", "007", "0.99999999999999999999", "0"),
]
EDGE_CASE_STORES = [
    "北",
    " 北店",
    "北店\u3000",
    "\u3000南",
    "別館店",
    "北店店",
    "overseas",
    "不明店",
    "店",
    "",
]
CUSTOMERS = [
    *(f"U{number}" for number in range(40)),
    "u1",
    "U1 ",
    "",
    "nan",
    "U0000000000",
]
UNIVERSITIES = ["北大学 / 本校", "北大学", "その他 学校", "南大学  / 西 / 東", ""]
COMPANIES = ["甲社", "乙社", "丙社", "丁社", "a", "A", "", "𠮷社", "ｱ社"]
STATUSES = [
    "参加",
    "参加",
    "参加",
    "参加予定",
    "参加予定",
    "キャンセル",
    "無断欠席",
    "参加 ",
]
FORMATS = [
    *["Meetup (店舗開催)"] * 4,
    "オンラインMeetup",
    "オンラインMeetup (自宅から参加)",
    "対面",
]
CLUB_IDS = ["1", "1.0", "2", "10", "2.0.0", "3.00", "テニス", "１"]

# Dates near month, fiscal year, award period and daylight saving time boundaries.
DAYS = [
    datetime(*day) + timedelta(offset)
    for day in [
        (2024, 4, 1),
        (2024, 11, 3),
        (2025, 1, 1),
        (2025, 3, 9),
        (2025, 4, 1),
        (2025, 9, 1),
        (2025, 10, 1),
        (2025, 12, 1),
    ]
    for offset in (-7, -1, 0, 9)
]
SECONDS_OF_DAY = [
    0,
    1,
    3600,
    7199,
    7200,
    9000,
    36000,
    37800,
    39600,
    43200,
    82800,
    86399,
]


class _RowGenerator(random.Random):
    def cell(
        self, typical: object, edge_cases: list = (), nulls: float = 0.04
    ) -> object:
        random_value = self.random()
        if random_value < nulls:
            return None
        if edge_cases and random_value < nulls + 0.08:
            return self.choice(edge_cases)
        return self.choice(typical) if isinstance(typical, list | range) else typical

    def moment(self) -> datetime:
        return self.choice(DAYS) + timedelta(seconds=self.choice(SECONDS_OF_DAY))

    def time(self, timestamp: datetime) -> str | None:
        time_of_day = f"{timestamp.hour}:{timestamp.minute}:{timestamp.second}"
        format_variants = [
            str(timestamp),
            f" {timestamp.isoformat()}.987 ",
            f"{timestamp.year}/{timestamp.month}/{timestamp.day} {time_of_day.removesuffix(':0')}",
            f"{timestamp.month}/{timestamp.day}/{timestamp.year} {time_of_day}".removesuffix(
                " 0:0:0"
            ),
        ]
        return self.cell(format_variants, BAD_TIMES)

    def number(self, upper_bound: int) -> str | None:
        return self.cell(
            str(self.randrange(upper_bound)), EDGE_CASE_NUMBERS, nulls=0.02
        )

    def store(self) -> str | None:
        return self.cell(["北店", "北店", "南店", *STORE_CODES], EDGE_CASE_STORES)

    def customer(self) -> str | None:
        return "UHOT" if self.random() < 1 / 3 else self.cell(CUSTOMERS)

    def student(self) -> dict:
        return {
            "university": self.cell(UNIVERSITIES, nulls=0.3),
            "faculty": self.cell(["工学部", "法学部"], nulls=0.6),
            "grade": self.cell(["1", "1", "1", "2"], nulls=0.2),
        }

    def delivered(
        self, make_row, count: int, key_columns: tuple[str, ...] = ()
    ) -> list[dict]:
        """Generate rows with exact duplicates, updates to existing keys and a sparse `seq`."""
        rows = [make_row() for _ in range(count)]
        rows += [dict(row) for row in self.choices(rows, k=count // 5)]
        rows += [
            {**make_row(), **{name: row[name] for name in key_columns}}
            for row in self.choices(rows, k=count // 5)
        ]
        seq_values = self.sample(range(-(2**21), 2**22), len(rows))
        origins = ["archive", "archive", "live", "live", "LIVE"]
        file_names = [
            "orders_202509_1.csv",
            "orders_202510_1.csv",
            "ORDERS_202510_2.csv",
            None,
        ]
        return [
            {
                **row,
                "seq": seq,
                "origin": self.choice(origins),
                "file_name": file_names[seq % 4],
            }
            for row, seq in zip(rows, seq_values)
        ]

    def order(self) -> dict:
        return {
            "connected_id": self.customer(),
            "order_id": self.cell(range(3)),
            "ordered_at": self.time(self.moment()),
            "store": self.store(),
            "drink": self.cell(
                ["茶", "ｿｰﾀﾞ", "ソーダ", "a", "B", "𠮷", "", '氷,\n"少なめ"']
            ),
            **self.student(),
        }

    def reservation(self) -> dict:
        time_ranges = [
            "10:00:00 - 11:00:00",
            "第2部 10:30:00～11:30:00",
            "11:00:00",
            "02:30:00",
            "23:59:59",
        ]
        return {
            "event_id": self.cell(range(0, 60_000, 500)),
            "member_id": self.cell(range(30)),
            "connected_id": self.customer(),
            "event_date": self.time(self.moment()),
            "event_time": self.cell(
                time_ranges, ["未定", "9:00:00", "25:00:00 - 10:00:00", "110:00:001"]
            ),
            "attend_status": self.cell(STATUSES),
            "cancel_note": self.cell(["キャンセル", "無断欠席", ""], nulls=0.7),
            "pickup": self.cell(["注力している", "注力していない"]),
            "club_id": self.cell(CLUB_IDS, nulls=0.85),
            "store": self.store(),
            "company": self.cell(COMPANIES),
            "meetup_type": self.cell(FORMATS),
            "reservation_day": self.time(self.moment()),
            "reservation_way": self.cell(["アプリ", "店頭"], nulls=0.2),
            "satisfaction": self.number(7),
            **self.student(),
        }

    def session(self) -> dict:
        valid_times = [
            "10:00",
            "10:00:00",
            " 10:30 ",
            "0:0",
            "2:30",
            "11:00:01.5",
            "12:00",
            "23:30",
        ]
        invalid_times = ["未定", "24:00", "10", "10:00.5", ""]
        return {
            "event_id": self.cell(range(0, 90_000, 500)),
            "event_date": self.time(self.moment()),
            "start_time": self.cell(valid_times, invalid_times),
            "end_time": self.cell(valid_times, invalid_times, nulls=0.2),
            "company": self.cell(COMPANIES),
            "store": self.store(),
            "meetup_type": self.cell(FORMATS),
            "company_attendance": self.number(3),
            "student_attendance_max": self.number(6),
            "student_reserved": self.number(7),
            "student_attendance": self.number(4),
            "created_at": self.time(self.moment()),
            "canceled_at": self.cell(self.time(self.moment()), nulls=0.8),
        }

    def view(self) -> dict:
        return {
            "view_date": self.time(self.moment()),
            "viewing": self.number(9),
            "store": self.store(),
            "store_code": self.cell([*STORE_CODES.values(), 0, -1, 120, 300]),
            "month_label": self.cell(["2025/4", " 2025-04 ", "2025/13", "2025/4/9"]),
        }

    def action(self) -> dict:
        return {
            "action_type": self.cell(
                "パンフレットがほしい", [" パンフレットがほしい", "話を聞きたい"]
            ),
            "acted_at": self.time(self.moment()),
            "member_id": self.cell(range(35)),
            "company": self.cell(COMPANIES),
            "store": self.store(),
            **self.student(),
        }

    def goal(self) -> dict:
        day = self.choice(DAYS)
        goal_columns = (
            "total_goal",
            "du_goal",
            "meetup_goal",
            "brochure_goal",
            "viewing_goal",
        )
        return {
            "tab_no": self.choice([0, 0, 1, 1, 2, 2, 3]),
            "store": self.cell([*STORE_CODES, *EDGE_CASE_STORES]),
            "store_code": self.cell([101, 102, 117, 499, 300], nulls=0.4),
            "target_month": self.cell(
                [f"{day:%Y/%m}", f" {day.year}-{day.month}", str(day)],
                ["合計", "2025/0"],
            ),
            "target_day": self.time(day),
            **{column: self.number(12) for column in goal_columns},
        }

    def club(self) -> dict:
        name = self.cell(["庭球部", "茶道部"], nulls=0.3)
        return {
            "club_id": self.cell(CLUB_IDS[:5]),
            "club_name": name,
            "goal_attendance": self.number(5),
        }

    def response(self, number: int) -> dict:
        shift = self.choice(DAYS) + timedelta(minutes=self.choice([150, 1320]))
        submitted_at = (
            shift
            - timedelta(hours=9)
            + timedelta(seconds=self.choice([-1, 0, 0, 9000, 9000, 90000]))
        )
        shift_variants = [
            f"{shift:%m-%d %H:%M}",
            f" {shift.year}-{shift.month}-{shift.day} {shift:%H:%M} ",
        ]
        answer_texts = {
            "store": self.store(),
            "staff_name": self.cell(
                ["北 一", "北\u3000 一", " 南\t二 ", ""], nulls=0.3
            ),
            "staff_number": self.number(5),
            "shift": self.cell(
                shift_variants,
                ["02-30 10:00", str(shift), f"{shift:%Y/%m/%d %H:%M}", ""],
            ),
            "customer_count": self.number(30),
            "target_count": self.number(4),
            "non_announcement": self.number(4),
            "invitation": self.number(3),
            **{
                f"own{i}": self.cell(["a", 'b,\r\n"c"', "", "NA", "\r"], nulls=0.4)
                for i in range(4)
            },
        }
        answers = [
            {
                "question_id": question_id,
                "text_answers": self.cell(
                    [[text], [text, "9"]], [[], [None, text]], 0.01
                ),
            }
            for question_id, text in answer_texts.items()
            if text is not None
        ]
        self.shuffle(answers)
        answers += [
            {
                "question_id": self.choice([None, "unlisted", *answer_texts]),
                "text_answers": ["1"],
            },
            None,
        ]
        valid_timestamps = [
            f"{submitted_at.isoformat()}{fraction}Z"
            for fraction in ("", ".5", ".500", ".000001")
        ]
        invalid_timestamps = [
            submitted_at.isoformat(),
            f"{submitted_at.isoformat()}.1234567Z",
            "2025-02-30T00:00:00Z",
            "",
        ]
        return {
            "response_id": f"R{number}",
            "create_time": self.cell(valid_timestamps, invalid_timestamps, nulls=0),
            "answers": self.cell([answers], nulls=0.02),
        }


FORM_ITEMS = [
    {"title": "はじめに 101", "is_page_break": False},
    *COMMON_QUESTIONS,
    question("own3", "接客数"),
    page_break("【１０１】北店 2階"),
    question("own0", "振り返り"),
    question("own1", "振り返り"),
    question("never_answered", "来月"),
    question(None, "作成中"),
    question("own0", None),
    page_break("店舗0102"),
    {"title": "空", "is_page_break": False, "question_item": {"question": None}},
    question("own2", 'No.1, "気づき"'),
    {**question("own1", "901"), "is_page_break": True},
    question("store", "接客数"),
    page_break("1234567890123"),
    question("own2", "RESPONSE_ID"),
    page_break(None),
]


def generate_messy_feeds(seed: int) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    responses = [generator.response(number) for number in range(600)]
    return {
        "drink_orders": generator.delivered(
            generator.order, 1200, ("connected_id", "order_id", "ordered_at")
        ),
        "reservations": generator.delivered(
            generator.reservation, 700, ("event_id", "member_id")
        ),
        "company_sessions": generator.delivered(generator.session, 300, ("event_id",)),
        "excluded_sessions": [
            {"event_id": event_id} for event_id in (None, 0, 500, 500, 1500, 7)
        ],
        "clubs": generator.delivered(generator.club, 10),
        "video_views": generator.delivered(generator.view, 200),
        "brochure_actions": generator.delivered(generator.action, 400),
        "store_goals": generator.delivered(generator.goal, 400),
        "form_items": FORM_ITEMS,
        "form_responses": responses + generator.choices(responses, k=60),
    }
