"""Previews of a promotion against plain Python over whole tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tidemark import jobs
from tidemark.operators import compare, transfer
from tidemark.sources.fleet import Fleet


@pytest.fixture(scope="module")
def sides(spark, odd):
    """Rows of staging and prod per table, project and key."""
    fleet = Fleet(spark, odd)
    projects = {r.project_id for r in transfer.registry_pairs(fleet.registry).collect()}
    out = {}
    for name in compare.CONTENT_TABLES:
        held = defaultdict(lambda: ([], []))
        for r in fleet.stored(name).collect():
            if r.project_id in projects and r.env in ("staging", "prod"):
                held[r.project_id, r.id][r.env == "prod"].append(r.asDict())
        out[name] = held
    return out


def test_content_diff(spark, odd, sides):
    expected = set()
    for name, held in sides.items():
        for (project, key), (new, old) in held.items():
            columns = sorted(c for c in (new or old)[0] if c not in (*compare.NOT_CONTENT, "id"))
            rows = [{tuple(r[c] for c in columns) for r in side} for side in (new, old)]
            if rows[0] == rows[1]:
                continue
            change = "add" if not old else "remove" if not new else "alter"
            differs = " ".join(c for c in columns if {r[c] for r in new} != {r[c] for r in old}) if change == "alter" else None
            expected.add((project, name, None if key is None else str(key), change, differs))
    found = [tuple(r) for r in jobs.content_diff(spark, odd).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert {r[3] for r in found} == {"add", "remove", "alter"}


def test_swapping_sides_swaps_add_and_remove(spark, odd):
    fleet = Fleet(spark, odd)
    there, back = (
        compare.content_diff(transfer.registry_pairs(fleet.registry, *envs), fleet.stored_tables(), ["posts"]).collect()
        for envs in (("staging", "prod"), ("prod", "staging")))
    swapped = {"add": "remove", "remove": "add", "alter": "alter"}
    assert {tuple(r) for r in there} == {(r.project_id, r.table_name, r.row_id, swapped[r.change], r.differs) for r in back}


def test_lost_edits(spark, odd, sides):
    def last(rows):
        return max((t for r in rows for t in (r["date_created"], r["date_updated"]) if t), default=None)

    expected = {(p, i, last(old), last(new)) for (p, i), (new, old) in sides["posts"].items() if old and (not new or last(old) > last(new))}
    assert {tuple(r) for r in jobs.lost_edits(spark, odd).collect()} == expected and expected


def test_assets_to_copy(spark, odd, sides):
    held = defaultdict(lambda: ([], []))
    for (project, _), both in sides["sys_files"].items():
        for side in (0, 1):
            for r in both[side]:
                held[project, r["storage"], r["filename_disk"]][side].append(r["filesize"])
    expected = set()
    for asset, (new, old) in held.items():
        state = None if not new else "missing" if not old else "changed" if any(s is None or s not in old for s in new) else None
        if state:
            expected.add((*asset, state, max((s for s in new if s is not None), default=None)))
    assert {tuple(r) for r in jobs.assets_to_copy(spark, odd).collect()} == expected and expected
