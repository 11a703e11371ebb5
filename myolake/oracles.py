"""DuckDB SQL that states what a query returns, kept as ``<query>.sql`` beside the job code.

The SQL reads the raw tables as views named after them. Files starting with ``_`` are shared
fragments (common table expressions) included by name, like ``{decoded_changes}``; patterns and
character tables come from the library itself so that both engines apply the same rule.
"""

from pathlib import Path

from myolake.functions.text import WHITE_SPACE_CLASS, decimal_digit_map
from myolake.functions.times import REPORT_TIME_PATTERN, SIGNAL_TIME_PATTERN

SQL_FOLDER = Path(__file__).parent / "plans" / "sql"


def _sql_literal_body(text: str) -> str:
    return text.replace("'", "''")


def _placeholders() -> dict[str, str]:
    chars, values = decimal_digit_map()
    values_sql = {
        "white_space": WHITE_SPACE_CLASS,
        "digit_chars": chars,
        "digit_values": values,
        # DuckDB names capture groups positionally; the optional fraction's point is not captured.
        "signal_time": SIGNAL_TIME_PATTERN.replace(r"(\.([0-9]{1,6}))?", r"(?:\.([0-9]{1,6}))?"),
        "report_time": REPORT_TIME_PATTERN,
    }
    return {k: _sql_literal_body(v) for k, v in values_sql.items()}


def _expand(sql: str, fragments: dict[str, str], values: dict[str, str]) -> str:
    for _ in range(3):
        for name, body in fragments.items():
            sql = sql.replace("{" + name + "}", body)
    for name, value in values.items():
        sql = sql.replace("{" + name + "}", value)
    return sql


def oracle_queries() -> dict[str, str]:
    files = sorted(SQL_FOLDER.glob("*.sql"))
    fragments = {
        p.stem[1:]: "\n".join(line for line in p.read_text(encoding="utf-8").splitlines() if not line.startswith("--"))
        for p in files
        if p.stem.startswith("_")
    }
    values = _placeholders()
    return {
        p.stem: _expand(p.read_text(encoding="utf-8"), fragments, values)
        for p in files
        if not p.stem.startswith("_")
    }
