"""Values that must come through loads and exports unchanged. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tidemark.functions.names import env_name
from tidemark.operators.snapshots import validate_snapshots
from tidemark.sources.inserts import sql_double


def test_prices_keep_all_digits_without_exponent(spark):
    prices = [1.25e-7, 2e-20, 1e21, -1.5e-9, 1234567.891, 12345678.25, 0.1, 100.0, -3.0, 1.7976931348623157e308]
    texts = [r[0] for r in spark.createDataFrame([(p,) for p in prices], "p double").select(sql_double(F.col("p"))).collect()]
    assert [float(t) for t in texts] == prices
    assert not any("E" in t or t.endswith(".0") for t in texts)
    assert texts[:5] == ["0.000000125", "0.00000000000000000002", "1" + "0" * 21, "-0.0000000015", "1234567.891"]


def test_text_after_a_snapshot_makes_it_invalid(spark):
    good = '{"version": 1, "server": {}, "vendor": "x"}'
    docs = [good, f" {good} \n", f"{good} trailing", f"{good}{good}", f"{good}, {good}", f"{good}, null", f"{good}]"]
    rows = [(k, 1, "dev", datetime(2024, 1, 1), doc) for k, doc in enumerate(docs)]
    frame = spark.createDataFrame(rows, "snapshot_id long, project_id long, env string, taken_at timestamp, doc string")
    found = {r.snapshot_id: r.valid for r in validate_snapshots(frame).collect()}
    assert found == {0: True, 1: True, 2: False, 3: False, 4: False, 5: False, 6: False}


def test_names_ignore_all_white_space_around_them(spark):
    assert spark.range(1).select(env_name(F.lit("\t Prod\n"))).first()[0] == "prod"
