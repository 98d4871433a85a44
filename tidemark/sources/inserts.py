"""Rendering rows as column-named SQL INSERT statements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType,
                               StringType, TimestampNTZType, TimestampType, BooleanType)

# The column order of the posts table as a content export writes it.
POSTS_COLUMNS = (
    "id", "status", "title", "slug", "body", "price", "priority", "legacy_code", "sort",
    "date_created", "date_updated", "user_created", "user_updated",
)

# Doubles nearer to zero than this have fewer than 15 digits of precision.
SMALLEST_NORMAL = 2.2250738585072014e-308


def sql_text(c: Column) -> Column:
    """A quoted SQL string literal, quotes doubled; everything else verbatim."""
    return F.concat(F.lit("'"), F.replace(c, F.lit("'"), F.lit("''")), F.lit("'"))


def shortest_digits(c: Column) -> Column:
    """A double as text, possibly with an exponent, with the fewest digits that read back as the same number.

    Spark's own text can have more digits than needed, but only where it has
    16 or more of them, or for numbers so small that they have lost precision:
    no two numbers of up to 15 digits share a double otherwise.
    """
    own = c.cast("string")
    long = F.length(F.regexp_replace(own, r"E.*|[^0-9]", "")) > 15
    tiny = F.abs(c) < SMALLEST_NORMAL
    tries = [F.format_string(f"%.{n - 1}e", c) for n in range(1, 18)]
    shorter = [F.when((tiny if n < 15 else long | tiny) & (t.try_cast("double") == c), t) for n, t in enumerate(tries, 1)]
    digits = F.regexp_replace(F.upper(F.coalesce(*shorter, own)), r"E\+?(-?)0*(?=\d)", "E$1")
    return F.regexp_replace(digits, r"(?:\.0+|(\.\d*[1-9])0+)(?=E|\z)", "$1")


def sql_double(c: Column) -> Column:
    """Plain decimal notation with the fewest digits that read back as the same double.

    An exponent is applied to the text, so no digit is lost.
    """
    shortest = shortest_digits(c)
    whole = F.regexp_extract(shortest, r"\A-?(\d+)", 1)
    digits = F.concat(whole, F.regexp_extract(shortest, r"\.(\d+)", 1))
    point = F.length(whole) + F.regexp_extract(shortest, r"E(-?\d+)\z", 1).try_cast("int")
    plain = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= F.length(digits), F.rpad(digits, point, "0"))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits))))
    )
    sign = F.when(shortest.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return F.when(shortest.rlike(r"\dE-?\d+\z"), F.concat(sign, plain)).otherwise(shortest)


def sql_literal(c: Column, data_type) -> Column:
    if isinstance(data_type, StringType):
        lit = sql_text(c)
    elif isinstance(data_type, (DoubleType, FloatType)):
        lit = sql_double(c)
    elif isinstance(data_type, (TimestampType, TimestampNTZType)):
        lit = F.concat(F.lit("'"), F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("+00'"))
    elif isinstance(data_type, (LongType, IntegerType, ShortType, ByteType, DecimalType)):
        lit = c.cast("string")
    elif isinstance(data_type, BooleanType):
        lit = F.when(c, F.lit("true")).otherwise(F.lit("false"))
    else:
        lit = sql_text(c.cast("string"))
    return F.coalesce(lit, F.lit("NULL"))


def render_inserts(df: DataFrame, table: str, columns: Sequence[str] = POSTS_COLUMNS, schema: str = "public") -> Column:
    """The INSERT statement of each row, values in ``columns`` order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    values = F.concat_ws(", ", *[sql_literal(F.col(c), types[c]) for c in columns])
    head = f"INSERT INTO {schema}.{table} ({', '.join(columns)}) VALUES ("
    return F.concat(F.lit(head), values, F.lit(");"))


def insert_statements(posts: DataFrame, table: str = "posts") -> DataFrame:
    return posts.select("project_id", "env", "id", render_inserts(posts, table).alias("statement"))


def write_statements(statements: DataFrame, dest: str) -> None:
    """Ship the statements as text files, one folder per environment."""
    statements.select("project_id", "env", "statement").write.mode("error").partitionBy(
        "project_id", "env"
    ).text(dest)
