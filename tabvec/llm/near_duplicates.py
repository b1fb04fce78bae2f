"""Near-duplicate documents: SetSketch bands find candidates, whole shingle sets confirm them.

Documents with equal shingle sets are joined first; only one of each set goes on. Bands of
registers gather similar sets in buckets. A bucket of n members costs about n comparisons a turn.
In the first turn every document meets the smallest of the ids that lead its buckets, which joins
most copies. Later turns sort each bucket that still holds several components by further
registers, so that the most similar sets stand together, and compare neighbours of different
components. Each turn sorts by other registers first, until one finds no more links. A last step
then finds every link that is left between the components of a bucket, by the rare shingles that
similar sets must share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabvec.llm.components import components
from tabvec.llm.hashing import Words, mix, rolling, slices
from tabvec.llm.set_sketch import REGISTERS, ROWS_PER_BAND, band_keys, likely_similarity, registers
from tabvec.operators.materialize import materialize

SLACK = 0.18  # over four standard errors of a similarity estimated from 128 registers
REACH = 3  # neighbours that a set meets in each sorted bucket
GRADES = 20  # sizes of one grade differ by a factor of exp(1 / GRADES) at most


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted; a text of fewer words is one shingle."""
    words = Words(texts, lower=True)
    hashes = rolling(words.hashes, width)
    sets = []
    for lo, hi in zip(words.first[:-1], words.first[1:], strict=True):
        if hi - lo >= width:
            own = np.sort(hashes[lo : hi - width + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            sets.append(rolling(words.hashes[lo:hi], int(hi - lo)) + np.uint64(hi - lo) if hi > lo else hashes[:0])
    return sets


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """``id, n_shingles, digest, registers``; the digest names the set, both null for empty sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [mix(s) for s in shingle_sets(part["text"], width)]
                digest = [np.array([s.sum(), mix(s).sum(), len(s)], np.uint64).tobytes() if len(s) else None for s in sets]
                yield pa.record_batch({
                    "id": part["id"],
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "digest": pa.array(digest, pa.binary()),
                    "registers": pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                })

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n_shingles long, digest binary, registers binary")


def bands(sets: DataFrame) -> DataFrame:
    """``key, id, near``: one row per band of each sketch; ``near`` holds the registers of the next band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sketches = unpack(batch["registers"])
                keys = band_keys(sketches)
                near = np.roll(sketches.view(np.int64), -1, axis=1)  # a band is 64 bits wide
                yield pa.record_batch({
                    "key": pa.array(keys.ravel().view(np.int64)),
                    "id": batch["id"].take(pa.array(np.repeat(np.arange(batch.num_rows), keys.shape[1]))),
                    "near": pa.array(near.ravel()),
                })

    return sets.select("id", "registers").mapInArrow(run, f"key long, id {sets.schema['id'].dataType.simpleString()}, near long")


def unpack(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def likely(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Pairs whose registers allow a similarity of ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sizes = [batch[c].to_numpy().astype(float) for c in ("size_a", "size_b")]
                found = likely_similarity(unpack(batch["registers_a"]), unpack(batch["registers_b"]), *sizes)
                yield batch.select(["a", "b"]).filter(pa.array(found >= least))

    def side(name: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.col("registers").alias(f"registers_{name}"), F.col("n_shingles").alias(f"size_{name}"))

    kind = sets.schema["id"].dataType.simpleString()
    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", "registers_a", "registers_b", "size_a", "size_b").mapInArrow(run, f"a {kind}, b {kind}")


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Pairs whose whole shingle sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                links = []
                for a, b in zip(shingle_sets(part["text_a"], width), shingle_sets(part["text_b"], width), strict=True):
                    both = np.sort(np.concatenate([a, b]))
                    shared = int((both[1:] == both[:-1]).sum())
                    links.append(100 * shared >= percent * (len(both) - shared))
                yield part.select(["a", "b"]).filter(pa.array(links))

    kind = pairs.schema["a"].dataType.simpleString()
    a, b = (texts.select(F.col("id").alias(n), F.col("text").alias(f"text_{n}")) for n in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, f"a {kind}, b {kind}")


def leading_pairs(members: DataFrame) -> DataFrame:
    """Each document with the smallest of the ids that lead its buckets."""
    lead = members.groupBy("key").agg(F.min("id").alias("a"))
    return members.join(lead, "key").where("a <> id").groupBy(F.col("id").alias("b")).agg(F.min("a").alias("a")).select("a", "b")


def mixed_buckets(placed: DataFrame) -> DataFrame:
    """The keys of buckets that hold several components."""
    return placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")


def neighbours(placed: DataFrame, turn: int) -> DataFrame:
    """Pairs of different components that stand together when buckets are sorted by ``near``.

    ``turn`` chooses the register that counts most; rows that differ in it are not compared, which
    also splits large buckets.
    """
    shift = 16 * (turn % ROWS_PER_BAND)
    near = F.shiftleft("near", shift).bitwiseOR(F.shiftrightunsigned("near", 64 - shift)) if shift else F.col("near")
    rows = placed.join(mixed_buckets(placed), "key").select("key", F.shiftright(near, 48).alias("first"), near.alias("near"), "id", "component")
    rows = rows.repartition("key", "first")
    order = Window.partitionBy("key", "first").orderBy("near", F.xxhash64("id", F.lit(turn)))
    before = [F.lag(F.struct("id", "component"), k).over(order) for k in range(1, REACH + 1)]
    pairs = rows.select("id", "component", F.array(*before).alias("before"))
    pairs = pairs.select("id", "component", F.explode("before").alias("other")).where("component <> other.component")
    return pairs.select(F.least("id", "other.id").alias("a"), F.greatest("id", "other.id").alias("b")).distinct()


def shingle_rows(docs: DataFrame, width: int) -> DataFrame:
    """``shingle, id, component, size``: one row per distinct shingle of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part["text"], width)
                sizes = np.array([len(s) for s in sets])
                owner = pa.array(np.repeat(np.arange(len(sets)), sizes))
                yield pa.record_batch({
                    "shingle": pa.array(np.concatenate(sets).view(np.int64)),
                    "id": part["id"].take(owner),
                    "component": part["component"].take(owner),
                    "size": pa.array(np.repeat(sizes, sizes)),
                })

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "component", "text").mapInArrow(run, f"shingle long, id {kind}, component {kind}, size long")


def remaining_pairs(placed: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Every pair of different components that can reach the similarity, among all sets in mixed buckets.

    Sets of x and y shingles are similar if they share ``percent * (x + y) / (100 + percent)`` of
    them. With the shingles of each set in one common order, the first that both hold must have
    as many behind it in either set. Rare shingles come first, so text that many documents share
    makes no pairs unless it suffices for the similarity. Shingles of one component only can't be shared.
    """
    rest = placed.join(mixed_buckets(placed), "key").select("id", "component").distinct().join(texts, "id")
    rows = shingle_rows(rest, width)
    held = rows.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.sum("n").alias("n"), F.max_by("component", "n").alias("main"), F.count("*").alias("owners")).where("owners > 1")
    shared = rows.join(held, "shingle").groupBy("id", "component", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle", "main"))).alias("shared")).where(F.size("shared") * 100 >= F.col("size") * percent)
    shared = materialize(shared, "shared-shingles")
    rows = shared.select("id", "component", "size", F.size("shared").alias("left"), F.posexplode("shared").alias("at", "own")).select(
        "id", "component", "size", "own.shingle", (F.col("left") - F.col("at")).alias("left"), (F.col("component") == F.col("own.main")).alias("main"))

    def grade(size: Column) -> Column:
        return F.floor(F.log(size) * GRADES).cast("int")

    # the smaller set of a pair waits under its grade of size, the larger one visits all grades it can
    # match; members of a shingle's main component meet only those of others
    small = rows.where(F.col("left") * (100 + percent) >= F.col("size") * 2 * percent).select(
        "shingle", grade(F.col("size")).alias("grade"), "main", F.col("id").alias("a"), F.col("component").alias("component_a"),
        F.col("size").alias("size_a"), F.col("left").alias("left_a"))
    least = F.greatest(F.lit(1.0), F.col("size") * percent / 100)
    large = rows.where(F.col("left") * 100 >= F.col("size") * percent).withColumn("grade", F.explode(F.sequence(grade(least * 0.999), grade(F.col("size")))))
    least = F.greatest(least, F.exp(F.col("grade") / GRADES)) * 0.999
    large = large.where(F.col("left") * (100 + percent) >= (F.col("size") + least) * percent).select(
        "shingle", "grade", F.explode(F.when(F.col("main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))).alias("main"),
        F.col("id").alias("b"), F.col("component").alias("component_b"), F.col("size").alias("size_b"), F.col("left").alias("left_b"))
    pairs = small.join(large, ["shingle", "grade", "main"]).where("component_a <> component_b").where(
        "size_a < size_b or size_a = size_b and a < b").where(
        F.least("left_a", "left_b") * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent)
    return pairs.select("a", "b").distinct()


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after further links between their members; nodes without a group are their own."""
    for end in "ab":
        own = groups.select(F.col("node").alias(end), F.col("component").alias(f"_{end}"))
        links = links.join(own, end, "left").withColumn(f"_{end}", F.coalesce(f"_{end}", end))
    links = materialize(links, "group-links")
    larger = components(links.select(F.col("_a").alias("a"), F.col("_b").alias("b")))
    larger = materialize(larger, "larger-groups")
    nodes = groups.unionByName(larger.select("node", F.col("node").alias("component"))).distinct()
    to = larger.select(F.col("node").alias("component"), F.col("component").alias("to"))
    return nodes.join(to, "component", "left").select("node", F.coalesce("to", "component").alias("component")).distinct()


def link_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, width: int = 5,
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` on shingles of ``width`` words.

    Words are lower-cased (A-Z). Returns ``id, n_shingles, component``, the component being the
    smallest id reachable over links. Null, empty and wordless texts have no shingles and stay
    alone; texts shorter than a shingle are one shingle; rows without an id are left out; extra
    columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketches = materialize(sketch_documents(docs, width), "sketches")
    sets = sketches.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("registers").alias("registers"), F.first("n_shingles").alias("n_shingles"))
    sets = materialize(sets, "sets")
    members = bands(sets)
    full = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = materialize(members.join(full, "key"), "buckets")
    texts = materialize(docs.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "candidates")
    pairs = tried = materialize(leading_pairs(members), "pairs")
    found = materialize(confirmed(likely(pairs, sets, percent / 100 - SLACK), texts, percent, width), "found")
    groups = materialize(components(found), "groups")
    turn = 0
    while True:
        placed = members.join(groups, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id"))
        pairs = materialize(neighbours(placed, turn).join(tried, ["a", "b"], "left_anti"), "pairs")
        found = materialize(confirmed(likely(pairs, sets, percent / 100 - SLACK), texts, percent, width), "found")
        if found.isEmpty():
            break
        tried = tried.unionByName(pairs)
        groups = materialize(merged(groups, found), "groups")
        turn += 1
    found = materialize(confirmed(remaining_pairs(placed, texts, percent, width), texts, percent, width), "found")
    if not found.isEmpty():
        groups = materialize(merged(groups, found), "groups")
    names = sets.select("digest", F.col("id").alias("first")).join(groups, F.col("first") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first").alias("component"))
    return sketches.join(names, "digest", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies, and whether it is the one to keep."""
    groups = link_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
