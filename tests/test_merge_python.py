"""Merged content, load order and incremental backups against plain Python over whole tables."""

from __future__ import annotations

import glob
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import load_order, transfer
from tidemark.plans import increments, merge, promotion
from tidemark.session import new_run_dir
from tidemark.sources.fleet import Fleet


def last_edit(rows):
    return max((t for r in rows for t in (r["date_created"], r["date_updated"]) if t), default=None)


def test_merge_keeps_the_last_edited_version(spark, odd):
    fleet = Fleet(spark, odd)
    projects = {r.project_id for r in transfer.registry_pairs(fleet.registry).collect()}
    posts, shown = defaultdict(lambda: defaultdict(list)), defaultdict(set)
    for r in fleet.posts.collect():
        posts[r.project_id, r.id][r.env].append(r)
    for r in fleet.translations.collect():
        shown[r.project_id, r.env, r.posts_id].add(r)
    expected = set()
    for (project, key), sides in posts.items():
        new, old = sides["staging"], sides["prod"]
        if project in projects and (new or old):
            origin = "staging" if not old or (new and last_edit(new) > last_edit(old)) else "prod"
            expected.add((project, key, origin, last_edit(sides[origin]), len(shown[project, origin, key])))
    assert {tuple(r) for r in jobs.merge_content(spark, odd).collect()} == expected
    assert {e[2] for e in expected} == {"staging", "prod"}


def test_second_merge_changes_nothing(spark, odd):
    fleet = Fleet(spark, odd)
    pairs, dest = transfer.registry_pairs(fleet.registry), new_run_dir(spark, "merge-test")
    merge.merge_content(spark, pairs, fleet.stored_tables(), f"{dest}/1")

    def merged(turn: int) -> dict:
        return {n: spark.read.parquet(f"{dest}/{turn}/tables/{n}") for n in ("posts", "posts_translations", "sys_files")}

    once = merged(1)
    tables = fleet.stored_tables()
    again = {n: tables[n].where("env != 'prod'").unionByName(once[n]) if n in once else tables[n] for n in tables}
    merge.merge_content(spark, pairs, again, f"{dest}/2")
    for name, df in merged(2).items():
        assert promotion.multiset_mismatch(once[name], df, ["project_id"]).isEmpty()
    own = fleet.translations.where("env = 'prod'").join(pairs, "project_id", "left_semi")
    repeats = own.groupBy("project_id", "id").count().where("count > 1").select("project_id", "id")
    clashes = once["posts_translations"].groupBy("project_id", "id").count().where("count > 1")
    assert clashes.join(repeats, ["project_id", "id"], "left_anti").isEmpty()
    tops = {(r.project_id, n): r.top for n in ("posts", "posts_translations")
            for r in once[n].groupBy("project_id").agg(F.max("id").alias("top")).collect()}
    for r in spark.read.parquet(f"{dest}/1/tables/_identity").collect():
        assert r.next_id > tops.get((r.project_id, r.table_name), 0)


def test_taken_ids_are_numbered_on(spark):
    schema = "project_id long, id long, title string"
    incoming = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 6, "c"), (1, 7, "d"), (2, 5, "e")], schema)
    held = spark.createDataFrame([(1, 6, "x"), (2, 9, "y")], schema)
    above = spark.createDataFrame([(1, 7), (2, 9)], "project_id long, top long")
    rows = merge.renumber_taken(incoming.repartition(3), held, above).collect()
    ids = {r.title: r.id for r in rows}
    assert len(rows) == 5 and ids["d"] == 7 and ids["e"] == 5
    assert sorted(ids[t] for t in "abc") == [5, 8, 9] and ids["c"] > 7


def test_waves_of_made_up_tables():
    # Made-up tables: a chain, a cycle of two that points at it, and a table on its own.
    parents = {"c": ["b"], "b": ["a"], "x": ["y", "b"], "y": ["x"], "a": [], "z": ["x", "a"], "alone": []}
    assert load_order.load_waves(parents) == {
        "a": (1, False), "b": (2, False), "c": (3, False), "x": (3, True), "y": (3, True), "z": (4, False), "alone": (1, False)}
    chain = {str(n): [str(n + 1)] for n in range(5000)} | {"5000": []}
    assert load_order.load_waves(chain)["0"] == (5001, False)


def test_load_order_of_the_fleet(spark, odd):
    wave = {(r.project_id, r.env, r.collection): (r.wave, r.cyclic) for r in jobs.load_order(spark, odd).collect()}
    reach = {(r.project_id, r.env, r.collection, r.depends_on) for r in jobs.reference_closure(spark, odd).collect()}
    parents = defaultdict(set)
    for project, env, child, parent in reach:
        mutual = (project, env, parent, child) in reach
        if child != parent:
            assert (wave[project, env, child] == wave[project, env, parent]) if mutual else (
                wave[project, env, child][0] > wave[project, env, parent][0])
            parents[project, env, child].add((parent, mutual))
    for (project, env, table), (n, cyclic) in wave.items():
        found = parents[project, env, table]
        assert cyclic == any(mutual for _, mutual in found)
        assert n == 1 + max((wave[project, env, p][0] for p, mutual in found if not mutual), default=0)


def test_incremental_backup(spark, odd):
    held = defaultdict(Counter)
    fleet = Fleet(spark, odd)
    registered = {r.project_id for r in fleet.registry.where("env = 'prod'").collect()}
    for name, df in fleet.stored_tables().items():
        for r in df.where("env = 'prod'").collect():
            held[r.project_id, name][r] += 1
    rows = jobs.incremental_backup(spark, odd).collect()
    assert {(r.project_id, r.table_name) for r in rows} == {(p, n) for p in registered for n in fleet.stored_tables()}
    for r in rows:
        given = held[r.project_id, r.table_name]
        changed = sum(n for row, n in given.items() if r.table_name == "posts" and (row.user_created or row.user_updated))
        assert (r.rows, r.added, r.removed, r.identical) == (sum(given.values()), changed, changed, True)


def test_increment_of_repeated_rows(spark):
    # Made-up rows: copies that grow, shrink, vanish and appear, a null, and more copies than one block holds.
    schema = "project_id long, env string, id long, title string"
    def table(counts):
        return spark.createDataFrame([(1, "prod", i, t) for (i, t), n in counts.items() for _ in range(n)], schema)

    before = {(1, "a"): 3, (2, None): 2, (3, "c"): 1, (4, "d"): 1}
    after = {(1, "a"): 1, (2, None): 5000, (4, "d"): 1, (5, "e"): 2}
    envs = spark.createDataFrame([(1, "prod")], "project_id long, env string")
    names = ("posts", "posts_translations", "sys_users", "sys_settings", "sys_files")
    tables = {n: table(before) for n in names}
    dest = new_run_dir(spark, "increment-test")
    (row,) = increments.back_up_change(
        spark, tables, envs, lambda now: {**now, "posts": table(after)}, dest).where("table_name = 'posts'").collect()
    assert tuple(row) == (1, "posts", 5004, 4998 + 2, 2 + 1, True)
    stored = spark.read.parquet(*glob.glob(f"{dest.removeprefix('file:')}/increment/posts/*"))
    assert stored.count() == 4
