"""Near-duplicate documents by an exact Jaccard join of their word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from tidemark.llm.batches import slices, small_batches, texts
from tidemark.llm.components import merge_components
from tidemark.llm.key_filter import probably_in
from tidemark.llm.words import WHITE_SPACE, alphabet, find_words
from tidemark.session import materialize

SHINGLE = 5
# Two documents link if 4 * shared >= 3 * all of their shingles.
SHARED, ALL = 4, 3
# Counters of the frequency sketch, and the parts in which tasks' sketches are added up.
COUNTERS = 1 << 20
PARTS = 64
# Documents with fewer shingles index single shingles only; others put about this many frequent ones into a class.
LEAST_COMBINED = 32
CLASS_SIZE = 4
# One more key is needed for as many shingles, so that a few common phrases make no candidates.
PER_KEY = 16
# Other sets that each set meets first, before all that is left is compared.
PARTNERS = 3
# Keys of so many sets or more aren't turned into pairs; their sets are compared by what they lack or add to a centre.
MANY = 32


def mix(value: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, so that each bit of the result depends on all bits."""
    value = (value ^ (value >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(32))


class Shingler:
    """Distinct shingle hashes of whole texts, A-Z in lower case."""

    letters = alphabet(WHITE_SPACE, fold_case=True)

    def __call__(self, whole: list[bytes]) -> list[np.ndarray]:
        words, out = find_words(whole, self.letters), []
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            own = words.hashes[a:b]
            width = min(SHINGLE, len(own))
            shingles = np.full(len(own) - width + 1 if len(own) else 0, width, np.uint64)
            for k in range(width):
                shingles = mix(shingles + own[k : k + len(shingles)])
            out.append(np.unique(shingles))
        return out


def set_number(shingles: np.ndarray) -> int:
    """A hash of a whole set, whatever its order."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))])).view(np.int64)[0])


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document, then the task's frequency sketch in parts."""
    shingler, sketch = Shingler(), np.zeros(COUNTERS, np.uint32)
    names = ["doc_id", "text_key", "n_shingles", "set_id", "part", "counts"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]

    def batch(*columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)], names
        )

    for rows in slices(batches, "text"):
        sets = shingler(texts(rows, "text"))
        sketch += np.bincount(np.concatenate(sets) >> np.uint64(44), minlength=COUNTERS).astype(np.uint32)
        ids = [set_number(s) if len(s) else None for s in sets]
        nothing = [None] * len(sets)
        yield batch(rows.column("doc_id").to_pylist(), rows.column("text_key").to_pylist(), list(map(len, sets)), ids, nothing, nothing)
    nothing = [None] * PARTS
    yield batch(nothing, nothing, nothing, nothing, range(PARTS), [pack_counts(part) for part in np.split(sketch, PARTS)])


def pack_counts(part: np.ndarray) -> bytes:
    """A part of the sketch, with as few bytes per counter as its largest count needs."""
    return part.astype(np.min_scalar_type(part.max())).tobytes()


def unpack_counts(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) * PARTS // COUNTERS}").astype(np.uint64)


def _add_counts(parts: pd.DataFrame) -> pd.DataFrame:
    total = sum(unpack_counts(counts) for counts in parts["counts"])
    return pd.DataFrame({"part": parts["part"].iloc[:1], "counts": [np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()]})


def class_counts(size: int) -> set[int]:
    """Numbers of classes under which a document indexes frequent shingles: those of all sizes it can link with.

    0 stands for no classes. Two linked documents have at least one number in common.
    """
    sizes = [max(1, -(-size * ALL // SHARED)), size, size * SHARED // ALL]
    low, high = (0 if n < LEAST_COMBINED else (n // CLASS_SIZE).bit_length() for n in (sizes[0], sizes[2]))
    return {0 if k < (LEAST_COMBINED // CLASS_SIZE).bit_length() else 1 << (k - 1) for k in range(low, high + 1)}


def signatures(shingles: np.ndarray, sketch: np.ndarray, frequent_from: float) -> np.ndarray:
    """Index keys of a document, such that two linked documents share one at least.

    Shingles are ordered alike in all documents: rare ones first, then frequent
    ones by class. At most a quarter of a document's shingles can lack from one
    that it links with. Its prefix is extended until it holds more than that,
    when every class counts one less than it has. Then a linked document
    shares a rare shingle of the prefix or two of one class, so rare ones are
    indexed singly and frequent ones as pairs within their class. The prefix is
    extended further, by one for each PER_KEY shingles, and as many more keys
    are shared.
    """
    need = len(shingles) - -(-len(shingles) * ALL // SHARED) + 1 + len(shingles) // PER_KEY
    counts = sketch[shingles >> np.uint64(44)]
    order = np.argsort((counts.astype(np.uint64) << np.uint64(32)) | (shingles & np.uint64(0xFFFFFFFF)), kind="stable")
    shingles, counts = shingles[order], counts[order]
    rare = int(np.searchsorted(counts, frequent_from))
    if rare >= need or not len(shingles):
        return shingles[:need]
    keys, frequent = [shingles[:rare]], shingles[rare:]
    for classes in class_counts(len(shingles)):
        if not classes:
            keys.append(frequent[: need - rare])
            continue
        of = mix(frequent) % np.uint64(classes)
        order = np.lexsort((frequent, of))
        ranked, of = frequent[order], of[order]
        again = np.concatenate([[False], of[1:] == of[:-1]])
        taken = int(np.searchsorted(np.cumsum(again), need - rare)) + 1
        ranked, of = ranked[:taken], of[:taken]
        for step in range(1, taken):
            same = of[step:] == of[:-step]
            if not same.any():
                break
            keys.append(mix(mix(ranked[:-step][same]) + ranked[step:][same] + np.uint64(classes)))
    return np.concatenate(keys)


def _copied(documents: DataFrame) -> DataFrame:
    """Text keys of the sets that several rows have."""
    texts_of = documents.where("set_id is not null").groupBy("set_id", "text_key").count()
    rows = F.sum("count").over(Window.partitionBy("set_id"))
    return texts_of.withColumn("rows", rows).where("rows > 1").select("text_key")


def _index(rows: DataFrame, copied: DataFrame, keys: Callable) -> DataFrame:
    """The index keys of every set, once each. Only those of copied texts are compared for that."""
    several, single = (
        part.select("text").mapInArrow(keys, "key long, set_id long, n_shingles int")
        for part in probably_in(rows, F.col("text_key"), copied)
    )
    return single.unionAll(several.distinct())


def _met(keyed: DataFrame) -> DataFrame:
    """Rows whose key belongs to two sets or more, with the key's number of sets and one of them to meet first.

    That is the least set of the key, so similar sets mostly get the same one.
    ``other`` is null for this set itself and for sets of too different a size.
    """
    key = Window.partitionBy("key")
    ends = keyed.withColumn("least", F.min("set_id").over(key)).withColumn("most", F.max("set_id").over(key))
    counted = ends.withColumn("least_n", F.min_by("n_shingles", "set_id").over(key)).withColumn("rows", F.count("*").over(key))
    differs = (F.col("set_id") != F.col("least")) & _similar_size("n_shingles", "least_n")
    return counted.where("least <> most").select("key", "set_id", "n_shingles", "rows", F.when(differs, F.col("least")).alias("other"))


def _similar_size(a: str, b: str):
    return (SHARED * F.least(a, b)) >= (ALL * F.greatest(a, b))


def _chosen_pairs(shared: DataFrame) -> DataFrame:
    """For each set the few others that it shares most keys with, among one chosen set per key."""
    pairs = shared.where("other is not null").groupBy("set_id", "other").count()
    best = Window.partitionBy("set_id").orderBy(F.desc("count"), "other")
    chosen = pairs.withColumn("place", F.row_number().over(best)).where(F.col("place") <= PARTNERS)
    return chosen.select("set_id", "other", F.col("set_id").alias("a"), F.col("other").alias("b"))


def _first_keys(met: DataFrame) -> DataFrame:
    """The keys by which each set can first meet a linked one, with the two keys before each.

    Keys are ordered alike for all sets, by how many rows have them. A linked
    set has at least three quarters of the shingles, so ``least`` keys are
    shared at the least, and the first of them has that many to follow.
    """
    own = Window.partitionBy("set_id")
    ordered = own.orderBy("rows", "key")
    least = 1 + F.floor(F.ceil(F.col("n_shingles") * ALL / SHARED) / PER_KEY)
    return (
        met.withColumn("keys", F.count("*").over(own)).withColumn("place", F.row_number().over(ordered))
        .withColumn("before", F.lag("key", 1).over(ordered)).withColumn("before_that", F.lag("key", 2).over(ordered))
        .where(F.col("place") <= F.col("keys") - least + 1)
        .select("key", "set_id", "n_shingles", "rows", "other", "before", "before_that")
    )


def _all_pairs(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """Every pair of sets that shares a key and lies in different components.

    The most frequent component of a key is never paired with itself, so only
    the sets outside of it are joined to all. Two sets that share one of the
    keys just before have met there already, so a pair comes up a few times
    and not once for each key that it shares. Most keys have sets of a single
    component; their rows are left out before the others are moved.
    """
    ends = shared.select("key", "set_id").join(labels, F.col("set_id") == F.col("node")).groupBy("key").agg(
        F.min("component").alias("least"), F.max("component").alias("most"))
    shared, _ = probably_in(shared, F.col("key"), materialize(ends.where("least < most").select("key")))
    placed = shared.join(labels, F.col("set_id") == F.col("node")).drop("node")
    counts = placed.groupBy("key", "component").count()
    main = counts.groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("of"))
    open_keys = placed.join(main.where("of > 1").drop("of"), "key")
    few = open_keys.where("component <> main").select(
        "key", F.col("set_id").alias("other"), F.col("n_shingles").alias("other_n"), F.col("component").alias("b"),
        F.col("before").alias("other_before"), F.col("before_that").alias("other_before_that"),
    )
    met_before = F.lit(False)
    for one in ("before", "before_that"):
        for two in ("other_before", "other_before_that"):
            met_before = met_before | F.coalesce(F.col(one) == F.col(two), F.lit(False))
    return (
        open_keys.withColumnRenamed("component", "a").join(few, "key")
        .where((F.col("a") != F.col("b")) & ((F.col("a") == F.col("main")) | (F.col("set_id") < F.col("other"))))
        .where(_similar_size("n_shingles", "other_n") & ~met_before)
        .select("set_id", "other", "a", "b").distinct()
    )


def _families(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """Sets by family: components that share keys of many sets belong to one, if there are several of them."""
    placed = shared.where(F.col("rows") >= MANY).join(labels, shared["set_id"] == labels["node"]).select("key", "component").distinct()
    ends = placed.groupBy("key").agg(F.min("component").alias("b"), F.max("component").alias("most")).where("b < most").drop("most")
    links = placed.join(ends, "key").select(F.col("component").alias("a"), "b").where("a <> b").distinct()
    links = materialize(links)
    nodes = links.select(F.col("a").alias("node")).unionAll(links.select("b")).distinct()
    families = merge_components(materialize(nodes.withColumn("component", F.col("node"))), links)
    families = families.select(F.col("node").alias("component"), F.col("component").alias("family"))
    return labels.join(families, "component").select(F.col("node").alias("set_id"), "family")


def _differences(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The shingles in which each set differs from its family's centre, and how far it exceeds what links it for sure.

    The centre is what most of a few members have. Links don't depend on it,
    only the number of differences does. Two sets whose ``excess`` adds up to 0
    or less are linked, whatever their differences.
    """
    sets, _ = probably_in(sets, F.col("set_id"), members.select("set_id"))
    members = materialize(members.join(sets.select("set_id", "shingles", "size"), "set_id"))
    draw = Window.partitionBy("family").orderBy(F.xxhash64("set_id"), "set_id")
    few = members.select("family", "set_id", "shingles").withColumn("place", F.row_number().over(draw)).where(F.col("place") <= MANY)
    usual = few.select("family", F.explode("shingles").alias("shingle")).groupBy("family", "shingle").count().where(F.col("count") > MANY // 2)
    centres = usual.groupBy("family").agg(F.collect_list("shingle").alias("centre"))
    centre = F.coalesce("centre", F.array().cast("array<long>"))
    differences = F.concat(F.array_except("shingles", centre), F.array_except(centre, "shingles"))
    out = members.join(centres, "family", "left").select("family", "set_id", "size", differences.alias("differences"))
    out = out.dropDuplicates(["set_id"])
    return materialize(out.select("family", "set_id", "differences", ((SHARED + ALL) * F.size("differences") - F.col("size")).alias("excess")))


def _nearest(different: DataFrame) -> DataFrame:
    """The set of each family that differs least from the centre."""
    nearest = different.groupBy("family").agg(F.min(F.struct("excess", "set_id")).alias("nearest"))
    return nearest.select("family", F.col("nearest.excess").alias("least"), F.col("nearest.set_id").alias("nearest"))


def _sure_links(different: DataFrame, nearest: DataFrame, labels: DataFrame) -> DataFrame:
    """Links to the nearest set. They join all sets of a family that are linked by having few differences."""
    near = different.join(nearest, "family").where("excess + least <= 0").select("set_id", "nearest")
    one, two = (labels.select(F.col("node").alias(name), F.col("component").alias(c)) for name, c in (("set_id", "a"), ("nearest", "b")))
    return near.join(one, "set_id").join(two, "nearest").select("a", "b")


def _shared_differences(different: DataFrame, nearest: DataFrame, labels: DataFrame) -> DataFrame:
    """All other links within families. Such sets have to differ from the centre in the same shingles.

    Each excess of 14 needs one more shared difference. Differences are
    ordered alike within a family, rare ones first, so two linked sets meet at
    one that has enough others behind it in both.
    """
    component = labels.select(F.col("node").alias("set_id"), "component")
    main = nearest.join(component, nearest["nearest"] == component["set_id"]).select("family", "least", F.col("component").alias("main"))
    each = different.select("family", "set_id", F.explode("differences").alias("difference"))
    times = each.groupBy("family", "difference").count().where("count > 1")
    ordered = each.join(times, ["family", "difference"]).groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("count", "difference")))["difference"].alias("common"))
    placed = ordered.join(different.drop("differences"), "set_id").join(component, "set_id").join(main, "family")
    # Sets outside of the main component can link with any; those inside only with sets that exceed more.
    other = F.when(F.col("component") == F.col("main"), F.greatest("least", 1 - F.col("least"))).otherwise(F.col("least"))
    needed = F.greatest(F.lit(1), F.ceil((F.col("excess") + other) / (2 * (SHARED + ALL)))).cast("int")
    index = materialize(
        placed.withColumn("needed", needed).where(F.size("common") >= F.col("needed"))
        .select("family", "set_id", "component", "excess", "common", (F.col("component") != F.col("main")).alias("outside"),
                F.posexplode(F.slice("common", F.lit(1), F.size("common") - F.col("needed") + 1)).alias("place", "difference"))
        .withColumn("behind", F.size("common") - F.col("place")).drop("place")
    )
    one, two = index.where("outside").alias("one"), index.alias("two")
    enough = F.ceil((F.col("one.excess") + F.col("two.excess")) / (2 * (SHARED + ALL)))
    return one.join(
        two,
        (F.col("one.family") == F.col("two.family")) & (F.col("one.difference") == F.col("two.difference"))
        & (F.col("one.component") != F.col("two.component")) & (~F.col("two.outside") | (F.col("one.set_id") < F.col("two.set_id")))
        & (F.least("one.behind", "two.behind") >= enough) & (F.size(F.array_intersect("one.common", "two.common")) >= enough),
    ).select(F.col("one.component").alias("a"), F.col("two.component").alias("b"))


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Two to four bits per shingle; each tells whether an odd number of shingles falls on it."""
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(one: bytes, two: bytes) -> int:
    """A lower bound of how many shingles only one of two sets has, from their sketches."""
    one, two = sorted((np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)), key=len)
    while len(two) > len(one):
        two = two[: len(two) // 2] ^ two[len(two) // 2 :]
    return int(np.bitwise_count(one ^ two).sum())


@F.pandas_udf(LongType())
def _least_differences(one: pd.Series, two: pd.Series) -> pd.Series:
    return pd.Series([least_difference(a, b) for a, b in zip(one, two, strict=True)], dtype="int64")


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Components linked by pairs of sets that are similar enough, by their whole shingle sets.

    Sketches rule out most other pairs first, so that few whole sets move.
    """
    def side(name: str, *columns: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])

    both = F.size(F.array_intersect("set_id_shingles", "other_shingles"))
    total = F.col("set_id_size") + F.col("other_size")
    sketched = pairs.join(side("set_id", "sketch", "size"), "set_id").join(side("other", "sketch", "size"), "other")
    # With 3/4 of all shingles shared, at most 1/7 of the two sizes' sum is not.
    close = materialize(
        sketched.where((SHARED + ALL) * _least_differences("set_id_sketch", "other_sketch") <= (SHARED - ALL) * total)
        .select("set_id", "other", "a", "b", "set_id_size", "other_size")
    )
    whole = close
    for name in ("set_id", "other"):
        needed, _ = probably_in(sets, F.col("set_id"), close.select(name))
        whole = whole.join(needed.select(F.col("set_id").alias(name), F.col("shingles").alias(f"{name}_shingles")), name)
    return whole.where(SHARED * both >= ALL * (total - both)).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by links between similar texts.

    Two texts link if they share at least 75 % of all their distinct 5-word
    shingles. A text of fewer words is one shingle. Returns doc_id, n_shingles
    and component_id, the smallest doc_id that links lead to.

    Texts with equal sets count as one from the start. A fixed-size sketch of
    shingle counts over all documents tells rare from frequent shingles;
    ``signatures`` turns them into index keys. Sets that share a key are
    candidates. First each meets a few others, which joins most groups, then
    every candidate pair that still lies in two components is compared, so no
    link is lost and large groups aren't expanded into all pairs.

    A null, empty or blank text has no shingles and links with nothing. Rows
    with a null id are grouped too, but give no component its id. Repeated
    rows come back each, an empty table gives an empty result, and further
    columns are ignored.
    """
    return _grouped(docs).select("doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def _grouped(docs: DataFrame) -> DataFrame:
    """Every row's id, text key and number of shingles, with the first row of its group and the group's number of rows.

    ``first`` has the smallest id, or none if the whole group lacks ids. It is null for texts without shingles.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    summaries = materialize(rows.mapInArrow(
        _summaries, "doc_id long, text_key long, n_shingles long, set_id long, part int, counts binary"
    ))
    documents = summaries.where("part is null").drop("part", "counts")
    parts = summaries.where("part is not null").select("part", "counts").groupBy("part").applyInPandas(_add_counts, "part int, counts binary")
    added = {row.part: row.counts for row in parts.collect()}
    sketch = np.concatenate([np.frombuffer(added.get(k, bytes(4 * COUNTERS // PARTS)), np.uint32) for k in range(PARTS)])
    mean = float(sketch.mean())
    frequent_from = mean + 8 * mean**0.5 + 30

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in slices(batches, "text"):
            sets = [s for s in shingler(texts(batch, "text")) if len(s)]
            if not sets:
                continue
            found = [signatures(s, sketch, frequent_from) for s in sets]
            times = [len(f) for f in found]
            ids = np.array([set_number(s) for s in sets])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(ids, times)),
                 pa.array(np.repeat([len(s) for s in sets], times).astype(np.int32))],
                ["key", "set_id", "n_shingles"],
            )

    shared = materialize(_first_keys(_met(_index(rows, _copied(documents), keys))))
    labels = materialize(shared.select(F.col("set_id").alias("node")).distinct().withColumn("component", F.col("node")))
    sets = _sets_of(rows, documents, labels)
    labels = merge_components(labels, _links(_chosen_pairs(shared), sets))
    different = _differences(_families(shared, labels), sets)
    nearest = materialize(_nearest(different))
    for links in (_sure_links, _shared_differences):
        labels = merge_components(labels, links(different, nearest, labels))
    labels = merge_components(labels, _links(_all_pairs(shared.where(F.col("rows") < MANY).drop("rows", "other"), labels), sets))
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")
    first = documents.where("set_id is not null").groupBy("set_id").agg(F.min(row).alias("first"), F.count("*").alias("rows"))
    placed = first.join(labels, first["set_id"] == labels["node"], "left").select(
        "set_id", "first", "rows", F.coalesce("component", "set_id").alias("component")
    )
    smallest = materialize(
        placed.groupBy("component").agg(F.min("first").alias("first"), F.sum("rows").alias("rows"))
        .join(placed.select("component", "set_id"), "component").select("set_id", "first", "rows")
    )
    return documents.join(smallest, "set_id", "left").select("doc_id", "text_key", "n_shingles", "first", "rows")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of ``docs``, with all its columns: the one with the smallest id.

    Rows without an id come last. Of rows that share both id and text, any one
    stays. Texts without shingles are in no group, so all of them stay.
    """
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    # Rows that go, and first rows that came more than once.
    listed = materialize(
        _grouped(docs).where("rows > 1").groupBy("doc_id", "text_key", stays.alias("stays")).agg(F.count("*").alias("times"))
        .where("not stays or times > 1").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "stays")
    )
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"))

    def probably(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        return probably_in(keyed, F.xxhash64("doc_id", "text_key"), rows.select(F.xxhash64("id", "key")))

    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    again = listed.where("stays")
    some, others = probably(listed)
    others = others.unionAll(some.join(listed, same, "left_anti")).select("row")
    once = probably(again)[0].join(again, same, "left_semi").groupBy("doc_id", "text_key").agg(F.any_value("row").alias("row"))
    return others.unionAll(once.select("row")).select("row.*")


def _sets_of(rows: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Whole shingle sets of the labelled sets, read again from one row of each.

    They are stored where they are read. A few come twice, or aren't labelled:
    those of repeated rows, and what the filters let through.
    """
    row_key = F.xxhash64("doc_id", "text_key")
    chosen = materialize(
        documents.join(labels, documents["set_id"] == labels["node"], "left_semi")
        .groupBy("set_id").agg(F.min(F.struct(row_key.alias("row_key"), "text_key")).alias("row")).select("row.*")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in slices(batches, "text"):
            sets = [s for s in shingler(texts(batch, "text")) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_number(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                 pa.array([parity_sketch(s) for s in sets], pa.binary()), pa.array([len(s) for s in sets], pa.int32())],
                ["set_id", "shingles", "sketch", "size"],
            )

    listed = rows
    for key, name in ((row_key, "row_key"), (F.col("text_key"), "text_key")):
        listed, _ = probably_in(listed, key, chosen.select(name))
    return materialize(listed.select("text").mapInArrow(read, "set_id long, shingles array<long>, sketch binary, size int"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the near-duplicate group it belongs to."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
