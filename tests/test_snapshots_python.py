"""Snapshot parsing against Python's strict JSON parser over whole tables."""

from __future__ import annotations

import json

import pytest

from tidemark import jobs


def _reject_constant(name):
    raise ValueError(name)


def py_parse(doc):
    """(valid, wrapped, document) by the rules the library documents."""
    if doc is None:
        return False, False, None
    text = doc.strip()
    if text.startswith("﻿"):
        text = text[1:].strip()
    if not text.startswith("{"):
        return False, False, None
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return False, False, None
    if not isinstance(obj, dict):
        return False, False, None
    data = obj.get("data", None)
    wrapped = "data" in obj and data is not None and data is not False
    document = data if wrapped else obj
    if not isinstance(document, dict):
        return False, False, None
    return True, wrapped, document


def py_flags(rows):
    out = {}
    for r in rows:
        valid, wrapped, d = py_parse(r["doc"])
        has = {k: bool(valid and k in d) for k in ("version", "server", "vendor")}
        out[r["snapshot_id"]] = (valid, valid and wrapped, has["version"], has["server"], has["vendor"],
                                 valid and all(has.values()))
    return out


def py_fields(rows):
    out = set()
    for r in rows:
        valid, _, d = py_parse(r["doc"])
        if not (valid and all(k in d for k in ("version", "server", "vendor"))):
            continue
        fields = d.get("fields")
        if not isinstance(fields, list):
            continue
        seen, ordinals = set(), {}
        for e in fields:
            if not isinstance(e, dict) or not isinstance(e.get("collection"), str) or not isinstance(e.get("field"), str):
                continue
            key = (e["collection"], e["field"])
            if key in seen:
                continue
            seen.add(key)
            ordinals[e["collection"]] = ordinals.get(e["collection"], 0) + 1
            s = e.get("schema") if isinstance(e.get("schema"), dict) else {}
            dv = s.get("default_value")
            dv = None if dv is None else dv if isinstance(dv, str) else json.dumps(dv, separators=(",", ":"))
            out.add((r["snapshot_id"], e["collection"], e["field"], ordinals[e["collection"]], e.get("type"),
                     s.get("data_type"), s.get("is_nullable"), bool(s.get("is_primary_key") or False), dv,
                     s.get("numeric_precision"), s.get("numeric_scale"), s.get("max_length")))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_validate_snapshots_matches_python(spark, request, folder):
    root = request.getfixturevalue(folder)
    raw = spark.read.parquet(f"{root}/schema_snapshots.parquet").collect()
    got = {r["snapshot_id"]: (r["valid"], r["wrapped"], r["has_version"], r["has_server"], r["has_vendor"], r["usable"])
           for r in jobs.validate_snapshots(spark, root).collect()}
    assert got == py_flags(raw)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_snapshot_fields_match_python(spark, request, folder):
    root = request.getfixturevalue(folder)
    raw = spark.read.parquet(f"{root}/schema_snapshots.parquet").collect()
    cols = ["snapshot_id", "collection", "field", "ordinal", "type", "data_type", "nullable", "is_key",
            "default_value", "numeric_precision", "numeric_scale", "max_length"]
    got = {tuple(r[c] for c in cols) for r in jobs.snapshot_fields(spark, root).collect()}
    assert got == py_fields(raw)
