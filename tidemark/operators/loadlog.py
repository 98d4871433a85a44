"""Classification of load logs: what failed when rows were loaded into a target.

A run is ``(project_id, env, run_id)``. Every figure is an aggregate that
combines map-side, so a run with billions of lines costs one partial
aggregate per task, not one task holding the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.exports import table_data_entries

# Text that marks an error line and a duplicate-key violation (case-sensitive).
ERROR_MARK = "ERROR:"
DUPLICATE_MARK = "duplicate key value violates unique constraint"
# A duplicate-key violation naming its constraint: the mark, a space, a quoted name.
CONSTRAINT_PATTERN = r'duplicate key value violates unique constraint "([^"]*)"'
RUN_KEY = ("project_id", "env", "run_id")
SAMPLE_SIZE = 10
# Text before a table's name, which a quote ends: its copy was aborted, or has begun.
COPY_FAILED = 'COPY failed for table "'
COPY_BEGUN = 'processing data for table "public.'


def is_error(line: Column) -> Column:
    return line.contains(ERROR_MARK)


def is_duplicate(line: Column) -> Column:
    return line.contains(DUPLICATE_MARK)


def run_status(errors: Column, duplicates: Column) -> Column:
    return (
        F.when(errors == 0, F.lit("clean"))
        .when((errors == duplicates) & (duplicates > 0), F.lit("duplicates_only"))
        .otherwise(F.lit("errors"))
    )


def classify_load_errors(log: DataFrame) -> DataFrame:
    """Per run: lines, errors, duplicate-key errors, other errors and status."""
    line = F.col("line")
    runs = log.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_error(line)).alias("errors"),
        F.count_if(is_duplicate(line)).alias("duplicates"),
    )
    return runs.select(
        *RUN_KEY,
        "lines",
        "errors",
        "duplicates",
        (F.col("errors") - F.col("duplicates")).alias("other"),
        run_status(F.col("errors"), F.col("duplicates")).alias("status"),
    )


def load_error_sample(log: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """The first ``size`` error lines of each run: filter first, then limit.

    ``row_number() <= size`` lets Spark insert a partial group limit before
    the shuffle, so each task ships at most ``size`` lines per run.
    """
    errors = log.filter(is_error(F.col("line"))).select(*RUN_KEY, "line_no", "line")
    order = Window.partitionBy(*RUN_KEY).orderBy("line_no")
    return (
        errors.withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") <= size)
        .drop("_rank")
    )


def constraint_violation_counts(log: DataFrame) -> DataFrame:
    """Duplicate-key violations per environment and named constraint."""
    named = log.filter(F.col("line").rlike(CONSTRAINT_PATTERN)).select(
        "project_id", "env", "run_id", F.regexp_extract("line", CONSTRAINT_PATTERN, 1).alias("constraint_name")
    )
    return named.groupBy("project_id", "env", "constraint_name").agg(
        F.count(F.lit(1)).alias("violations"), F.countDistinct("run_id").alias("runs")
    )


def load_health_rollup(log: DataFrame) -> DataFrame:
    """Run outcomes rolled up per project."""
    runs = classify_load_errors(log)
    status = F.col("status")
    return runs.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(status == "clean").alias("clean"),
        F.count_if(status == "duplicates_only").alias("duplicates_only"),
        F.count_if(status == "errors").alias("with_errors"),
        F.sum("errors").alias("errors"),
        F.sum("duplicates").alias("duplicates"),
        F.max("run_id").alias("last_run"),
    )


def _names_after(line: Column, mark: str) -> Column:
    """Everything that a line has between the mark and a later quote. Names may hold quotes, so each one could be the end."""
    def texts(rest: Column) -> Column:
        pieces = F.split(rest, '"')
        ends = F.filter(F.sequence(F.lit(0), F.size(pieces) - 1), lambda n: n > 0)
        return F.transform(ends, lambda n: F.array_join(F.slice(pieces, 1, n), '"'))

    after = F.slice(F.split(line, mark), 2, F.length(line) + 1)
    return F.array_distinct(F.flatten(F.transform(after, texts)))


def emptied_tables(listing: DataFrame, log: DataFrame) -> DataFrame:
    """Per load and exported table, whether the table was loaded again after it had been cleared.

    One bad row aborts a table's whole copy (``failed``), and a table that the
    log never mentions was cleared for nothing (``absent``). Only the few log
    lines that name a table are looked at, and they are added up per table
    before they meet the export's list.
    """
    line = F.col("line")
    named = log.where(line.contains(COPY_FAILED) | line.contains(COPY_BEGUN)).select(*RUN_KEY, "line_no", F.explode(F.concat(
        F.transform(_names_after(line, COPY_FAILED), lambda t: F.struct(t.alias("table_name"), F.lit(True).alias("failure"))),
        F.transform(_names_after(line, COPY_BEGUN), lambda t: F.struct(t.alias("table_name"), F.lit(False).alias("failure"))),
    )).alias("n")).select(*RUN_KEY, "line_no", "n.*")
    copies = named.groupBy(*RUN_KEY, "table_name").agg(
        F.count_if("failure").alias("failures"), F.min(F.when(F.col("failure"), F.col("line_no"))).alias("first_failure"))
    exported = table_data_entries(listing).select("project_id", "run_id", "table_name").distinct()
    cleared = log.select(*RUN_KEY).distinct().join(exported, ["project_id", "run_id"])
    state = F.when(F.col("failures") > 0, "failed").when(F.col("failures") == 0, "loaded").otherwise("absent")
    return cleared.join(copies, [*RUN_KEY, "table_name"], "left").select(
        *RUN_KEY, "table_name", state.alias("state"), F.coalesce("failures", F.lit(0)).alias("failures"), "first_failure")
