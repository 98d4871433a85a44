"""INSERT text against a plain-Python rendering of the same rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tidemark import jobs
from tidemark.sources.inserts import POSTS_COLUMNS


def py_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        text = format(Decimal(repr(v)), "f")
        if "." in text:
            text = text.rstrip("0").rstrip(".")
        return text
    if isinstance(v, dt.datetime):
        return "'" + v.strftime("%Y-%m-%d %H:%M:%S.%f") + "+00'"
    return "'" + str(v).replace("'", "''") + "'"


def expected_statement(row) -> str:
    values = ", ".join(py_literal(row[c]) for c in POSTS_COLUMNS)
    return f"INSERT INTO public.posts ({', '.join(POSTS_COLUMNS)}) VALUES ({values});"


def test_statements_match_python_rendering(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/cms_posts.parquet")
    expected = sorted(expected_statement(r) for r in posts.collect())
    got = sorted(r["statement"] for r in jobs.render_inserts(spark, sf001).collect())
    assert got == expected


def test_odd_values(spark):
    # Made-up rows for the test: quotes, a new line, non-Latin text, tiny and huge prices.
    schema = ("id long, project_id long, env string, status string, title string, slug string, body string, "
              "price double, priority string, legacy_code string, sort int, date_created timestamp, "
              "date_updated timestamp, user_created string, user_updated string")
    t = dt.datetime(2024, 2, 29, 23, 59, 59, 5)
    rows = [
        (1, 1, "dev", "it's", "a\nb", "s", "«Größe» 価格", 0.1, None, None, -3, t, None, None, None),
        (2, 1, "dev", None, "", "s", None, 1e-7, "x", "y", None, t, t, "u", "v"),
        (3, 1, "dev", "d", "t", "s", None, 123456789012.5, None, None, 0, t, None, None, None),
        (4, 1, "dev", "d", "t", "s", None, 2e23, None, None, 0, t, None, None, None),
        (5, 1, "dev", "d", "t", "s", None, 122996968160548016.0, None, None, 0, t, None, None, None),
        (6, 1, "dev", "d", "t", "s", None, 5e-324, None, None, 0, t, None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    from tidemark.sources.inserts import insert_statements

    got = sorted(r["statement"] for r in insert_statements(df).collect())
    assert got == sorted(expected_statement(r) for r in df.collect())
