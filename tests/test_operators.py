"""Operator behaviour on small rows built here, odd cases included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.uuids import normalize_uuid, uuid_class
from tidemark.operators import loadlog, loads, scrub, snapshots
from tidemark.operators.schema_diff import SchemaFrames, diff_pairs
from tidemark.operators.transfer import first_per_key

U = "16d4cb00-7a6a-443c-95fa-fdc815bd0e30"


def test_normalize_uuid_spellings(spark):
    cases = [
        (U, U), (U.upper(), U), ("{" + U + "}", U), (U.replace("-", ""), U),
        ("16d4-cb007a6a443c95fafdc815bd0e30", U), (" " + U, None), (U + "\n", None),
        ("not-a-uuid", None), ("", None), ("{{" + U + "}}", None), (U[:-1], None), (None, None),
    ]
    df = spark.createDataFrame(cases, "v string, want string")
    got = df.select("want", normalize_uuid(F.col("v")).alias("got")).collect()
    assert all(r["want"] == r["got"] for r in got)


def test_uuid_classes(spark):
    df = spark.createDataFrame([(U,), (U.upper(),), ("x",), (None,)], "v string")
    assert [r[0] for r in df.select(uuid_class(F.col("v"))).collect()] == ["canonical", "fixable", "malformed", "null"]


def _docs(spark, docs):
    t = dt.datetime(2024, 1, 1)
    rows = [(i, 1, "dev", t + dt.timedelta(days=i), d) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "snapshot_id long, project_id long, env string, taken_at timestamp, doc string")


def test_validate_snapshots_odd_documents(spark):
    # Made-up documents for the test, broken on purpose: wrong formats, truncation, missing keys.
    header = '"version": 1, "server": "x", "vendor": "postgres"'
    docs = [
        "{" + header + "}",                       # bare
        '{"data": {' + header + "}}",             # wrapped
        "﻿ \n {" + header + "} \n",          # byte-order mark and white space
        '{"data": null, ' + header + "}",          # data null: not wrapped
        '{"data": false, ' + header + "}",         # data false: not wrapped
        '{"version": null, "server": "x"}',        # null value counts, vendor missing
        "version: 1\nserver: x\nvendor: y",       # YAML
        '{"version": 1, "server"',                 # truncated
        "",
        None,
        '["version"]',
        '{"data": [1]}',                          # wrapped, but not an object
    ]
    got = {r["snapshot_id"]: r for r in snapshots.validate_snapshots(_docs(spark, docs)).collect()}
    assert [got[i]["usable"] for i in range(len(docs))] == [True, True, True, True, True] + [False] * 7
    assert [got[i]["wrapped"] for i in range(5)] == [False, True, False, False, False]
    assert got[5]["valid"] and got[5]["has_version"] and not got[5]["has_vendor"]
    assert not any(got[i]["valid"] for i in range(6, 12))


def test_schema_diffed_with_itself_is_empty(spark, sf001):
    snaps = spark.read.parquet(f"{sf001}/schema_snapshots.parquet")
    frames = SchemaFrames(snaps)
    latest = snapshots.latest_snapshot(snaps)
    pairs = latest.select("project_id", "env", F.col("snapshot_id").alias("source_snapshot"),
                          F.col("snapshot_id").alias("target_snapshot"))
    assert diff_pairs(frames, pairs, ["project_id", "env"], include_system=True).isEmpty()


def test_load_log_classification(spark):
    # Made-up log lines for the test.
    lines = [
        ("r", 1, "e", 1, "INSERT 0 1"),
        ("r", 1, "e", 2, 'ERROR:  duplicate key value violates unique constraint "a_pkey"'),
        ("r", 1, "e", 3, "ERROR:  Duplicate Key value violates unique constraint"),
        ("s", 1, "e", 1, 'psql: ERROR:  duplicate key value violates unique constraint "b"'),
        ("t", 1, "e", 1, ""),
    ]
    log = spark.createDataFrame(lines, "run_id string, project_id long, env string, line_no long, line string")
    got = {r["run_id"]: r for r in loadlog.classify_load_errors(log).collect()}
    assert (got["r"]["errors"], got["r"]["duplicates"], got["r"]["other"], got["r"]["status"]) == (2, 1, 1, "errors")
    assert got["s"]["status"] == "duplicates_only" and got["t"]["status"] == "clean"
    names = {r["constraint_name"] for r in loadlog.constraint_violation_counts(log).collect()}
    assert names == {"a_pkey", "b"}


def _posts(spark, rows):
    schema = ("id long, project_id long, env string, status string, price double, "
              "user_created string, user_updated string")
    return spark.createDataFrame(rows, schema)


def test_tolerant_load_law_and_reasons(spark):
    # Made-up posts for the test, with bad values on purpose.
    rows = [
        (1, 1, "staging", "draft", 1.0, U, None),
        (1, 1, "staging", "draft", 2.0, U, None),            # repeated key
        (2, 1, "staging", None, 1.0, None, None),             # null status
        (None, 1, "staging", "draft", 1.0, None, None),       # null id
        (3, 1, "staging", "draft", 1e11, None, None),         # too large for numeric(12,2)
        (4, 1, "staging", "draft", 9999999999.994, None, None),
        (5, 1, "staging", "draft", None, "not-a-uuid", None),  # malformed reference
    ]
    df = _posts(spark, rows)
    c = loads.tolerant_load_counts(df).collect()[0]
    assert (c["accepted"], c["duplicate_key"], c["invalid_value"], c["null_violation"]) == (2, 1, 2, 2)
    assert c["incoming"] == c["accepted"] + c["duplicate_key"] + c["invalid_value"] + c["null_violation"]
    accepted, rejects = loads.tolerant_load(df)
    assert accepted.count() + rejects.count() == df.count()


def test_scrub_keeps_everything_else(spark):
    df = _posts(spark, [(1, 1, "dev", "a", 1.5, U, None), (2, 1, "dev", "b", None, None, "x")])
    out = scrub.scrub_user_refs(df)
    assert out.schema == df.schema
    assert out.select("id", "status", "price").collect() == df.select("id", "status", "price").collect()
    assert out.filter(F.col("user_created").isNotNull() | F.col("user_updated").isNotNull()).isEmpty()


def test_first_per_key_is_deterministic_and_keeps_null_keys(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (None, "x"), (None, "y")], "id long, v string")
    rows = sorted(((r["id"], r["v"]) for r in first_per_key(df, ["id"]).collect()), key=str)
    assert rows == sorted([(1, "a"), (None, "x"), (None, "y")], key=str)
