"""Cross-check SQL for the reports, stated independently in DuckDB's dialect.

Each ``sql/<job>.sql`` file says what a job returns, written directly against the raw
source tables (registered as views under their names). The shared cleaning rules are the
common table expressions of ``sql/star_views.sql``; ``{year_month_sales}`` and
``{store_totals}`` stand for shared fragments, and ``{build_sales_wide_table}`` for that job's. Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
FRAGMENTS = ("star_views", "year_month_sales", "store_totals")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def oracle_sql_for(name: str) -> str:
    """The full DuckDB statement for one job."""
    body = _read(name)
    for fragment in (*FRAGMENTS[1:], "build_sales_wide_table"):
        body = body.replace("{" + fragment + "}", _read(fragment))
    views = _strip_comments(_read("star_views"))
    joiner = "\n" if body.lstrip().upper().startswith("SELECT") else ",\n"
    return f"WITH {views}{joiner}{body}"


def oracle_queries() -> dict[str, str]:
    """Every job that has cross-check SQL, mapped to its full statement."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in FRAGMENTS)
    return {name: oracle_sql_for(name) for name in names}
