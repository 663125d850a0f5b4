"""Reference queries in DuckDB SQL, used to verify job output.

Each `sql/<name>.sql` file next to a job holds one SELECT over the raw feeds and other such files.
Queries parse columns with the macros below, e.g. `@time(ordered_at)`. No job runs this SQL.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_YEAR = r"(19|20|21)\d\d"
_TIME_OF_DAY = r"([01]?\d|2[0-3]):[0-5]?\d(:[0-5]?\d(\.\d+)?)?"
_DAY = rf"({_YEAR}-\d\d?-\d\d?|{_YEAR}/\d\d?/\d\d?|\d\d?/\d\d?/{_YEAR})"
_TIME_FORMATS = [
    date_format + time_format
    for date_format in ("%Y-%m-%d", "%m/%d/%Y", "%Y/%m/%d")
    for time_format in (" %H:%M:%S", " %H:%M", "")
]
_NUMBER = r"-?[0-9０-９]{1,12}(\.[0-9０-９]+)?"
_ASCII_DIGITS = "translate(trim($, ' '), '０１２３４５６７８９', '0123456789')"
_NO_FRACTION = "split_part(trim($, ' '), '.', 1)"


def _when_matches(pattern: str, value: str) -> str:
    return f"(CASE WHEN regexp_full_match($, ' *{pattern} *') THEN {value} END)"


_TIME = _when_matches(
    f"{_DAY}([ T]{_TIME_OF_DAY})?",
    f"try_strptime(replace({_NO_FRACTION}, 'T', ' '), {_TIME_FORMATS})",
)
_BARE_MONTH = _when_matches(
    rf"{_YEAR}[-/]\d\d?", "try_strptime(trim($, ' '), ['%Y/%m', '%Y-%m'])"
)

# Macro name -> SQL template, where `$` is the column placeholder.
SQL_MACROS = {
    "number": _when_matches(_NUMBER, f"{_ASCII_DIGITS}::DOUBLE"),
    "whole": _when_matches(_NUMBER, f"split_part({_ASCII_DIGITS}, '.', 1)::BIGINT"),
    "time": _TIME,
    "clock": _when_matches(
        _TIME_OF_DAY, f"try_strptime({_NO_FRACTION}, ['%H:%M:%S', '%H:%M'])::TIME"
    ),
    "month": f"date_trunc('month', coalesce({_BARE_MONTH}, {_TIME}))::DATE",
    "instant": _when_matches(
        rf"{_YEAR}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?Z",
        "try_cast(trim($, ' Z') AS TIMESTAMP)",
    ),
    "month_of": "date_trunc('month', $)::DATE",
    "stripped": r"regexp_replace($, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z', '', 'g')",
    "in_kpi_scope": "($ BETWEEN 1 AND 499 AND $ NOT IN (117, 120))",
}


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def names() -> list[str]:
    return sorted(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = (
        table
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
        if table in _load_sql_files()
    )
    return [
        *(dep for table in direct_deps for dep in _resolve_dependencies(table)),
        name,
    ]


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement over views named after the raw feeds."""
    ctes = (
        f"{dep} AS (\n{_load_sql_files()[dep]})"
        for dep in dict.fromkeys(_resolve_dependencies(name))
    )
    sql = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return re.sub(
        r"@(\w+)\(([\w.]+)\)",
        lambda match: SQL_MACROS[match[1]].replace("$", match[2]),
        sql,
    )
