"""Partial promotions against plain Python over whole tables."""

from __future__ import annotations

import re
from collections import defaultdict

from tidemark import jobs
from tidemark.operators import transfer
from tidemark.sources.fleet import Fleet


def uuid(text):
    text = re.sub(r"\A\{(.*)\}\Z", r"\1", text or "").replace("-", "")
    return text.lower() if re.fullmatch(r"[0-9a-fA-F]{32}", text) else None


def test_selective_transfer(spark, odd):
    fleet = Fleet(spark, odd)
    projects = sorted(r.project_id for r in transfer.registry_pairs(fleet.registry).collect())
    rows = {}
    for name in ("posts", "posts_translations", "sys_files"):
        rows[name] = defaultdict(list)
        for r in fleet.stored(name).collect():
            rows[name][r.project_id, r.env].append(r)
    expected = set()
    for p in projects:
        new, old = ({n: rows[n][p, env] for n in rows} for env in ("staging", "prod"))
        posts = {r.id for r in new["posts"] if (r.status or "").strip().lower() == "published"}
        shown = [r for r in new["posts_translations"] if r.posts_id in posts]
        images = {uuid(r.image) for r in shown} - {None}
        held = {uuid(r.id) for r in old["sys_files"]}
        moved = {"posts": posts, "posts_translations": {r.id for r in shown},
                 "sys_files": {r.id for r in new["sys_files"] if uuid(r.id) in images - held}}
        for name, ids in moved.items():
            own = [r.id for r in old[name]]
            expected.add((p, name, len(ids - set(own)), len(ids & set(own)), sum(i not in ids for i in own) + len(ids)))
    assert {tuple(r) for r in jobs.selective_transfer(spark, odd).collect()} == expected
    assert any(e[3] for e in expected) and any(e[1] == "sys_files" and e[2] for e in expected)


def test_restore_one_environment(spark, odd):
    refreshed = {(r.project_id, r.table_name): r.rows_after for r in jobs.refresh_tables(spark, odd).collect()}
    given = {(r.project_id, r.table_name): r.rows for r in jobs.backup_tables(spark, odd).collect()}
    registry = Fleet(spark, odd).registry.where("env = 'prod'").collect()
    for chosen in (min(r.env_key for r in registry), max(r.env_key for r in registry)):
        rows = jobs.restore_environment(spark, odd, chosen).collect()
        assert {(r.project_id, r.table_name) for r in rows} == set(given)
        for r in rows:
            key, mine = (r.project_id, r.table_name), chosen == f"p{r.project_id}/prod"
            assert (r.restored, r.identical) == ((True, True) if mine else (False, None))
            assert r.rows == (given[key] if mine else refreshed.get(key, given[key]))
