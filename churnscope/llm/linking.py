"""Groups of linked items, from buckets of candidates and an exact check of pairs.

Items that share a bucket may be linked; a check decides. Comparing all pairs
of a bucket would grow with the square of its size, so every round compares a
bucket's items only with one of them, its centre, and merges what is linked.
Items already in the same group need no comparison. Once few pairs between
different groups are left, or a round merges little, all of those are
compared by short sketches, a block of items with another block at a time.
So no link between two groups that share a bucket is lost, and
a bucket of thousands of near copies costs thousands of comparisons.

Thousands of items may be alike without being linked. Alike items are
therefore not listed in pairs: they form clusters, and the full contents of a
cluster meet in blocks, each pair of blocks inside a task, which returns links
only.

Tables between rounds are written to the shared run folder, so lost executors
cost a re-run of one round at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.session import new_folder

BROADCAST_BYTES = 16 << 20
BATCH_BYTES = 8 << 20
PAIRS_PER_ITEM = 100        # once the open pairs are that few, comparing their sketches costs less than another round
MOST_ROUNDS = 8
BLOCK_ITEMS = 200           # compared by their sketches
BLOCK_VALUES = 250_000      # of all contents in a block
CLUSTER_ITEMS = 1000        # in a block, however short their contents
EDGES_AT_ONCE = 500_000     # 8 MB; so few need no rounds to find what they connect
COLUMNS_AT_ONCE = 4096
LEAST_MERGED = 50           # a round that links fewer than one in so many rows is followed by the last one


@contextmanager
def _lean_writes(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, a job holds little that it no longer needs.

    Python workers get rows in batches of about BATCH_BYTES, which both sides hold in memory,
    and a job's shuffle files go when it ends.
    """
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES), "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to the shared run folder and read back, which cuts the lineage."""
    path = new_folder(df.sparkSession, name)
    with _lean_writes(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(small: DataFrame, row_bytes: int = 32) -> DataFrame:
    """A written table of narrow rows, marked for broadcast only if its counted rows allow it."""
    return F.broadcast(small) if small.count() * row_bytes <= BROADCAST_BYTES else small


def shared_buckets(keyed: DataFrame) -> DataFrame:
    """The rows (bucket, id, size) of buckets that hold several ids, each once."""
    shared = saved(keyed.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                   .where("low < high").select("bucket"), "shared")
    return saved(keyed.join(sized(shared), "bucket").distinct(), "buckets")


def components(links: DataFrame) -> DataFrame:
    """(id, root): the smallest id that each linked id reaches; links has columns a and b.

    Alternates two steps, each of which hangs neighbours under their smallest
    common neighbour, until every component is a star around its root. Up to
    EDGES_AT_ONCE links are followed within one task.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .where("u <> v").distinct(), "edges")
    if edges.count() <= EDGES_AT_ONCE:
        return saved(edges.coalesce(1).mapInArrow(_roots, "id long, root long"), "roots")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = saved(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .unionByName(small.select("u", F.col("m").alias("v"))).where("u <> v").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root"))
        before = now


def least_reached(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For each place from 0 to size - 1, the smallest place that it reaches."""
    least = np.arange(size)
    while len(left):
        low, before = np.minimum(least[left], least[right]), least.copy()
        np.minimum.at(least, left, low)
        np.minimum.at(least, right, low)
        least = least[least]
        if (least == before).all():
            break
    return least


def _connected(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """As few pairs as connect the same ids: each id with the smallest one that it reaches."""
    ids, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    least = least_reached(place[:len(a)], place[len(a):], len(ids))
    joined = least != np.arange(len(ids))
    return np.stack([ids[least[joined]], ids[joined]])


def _roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [[column.to_numpy() for column in batch.columns] for batch in batches]
    if edges:
        roots, ids = _connected(*np.concatenate(edges, axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(roots)], ["id", "root"])


def common_values(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """How many values each set of one list shares with each of the other, as a product of 0/1 matrices."""
    sizes = [len(values) for values in one + two]
    values, column = np.unique(np.concatenate(one + two), return_inverse=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    first = row < len(one)
    shared = np.zeros(len(values), bool)
    shared[column[first]] = True
    shared &= np.bincount(column[~first], minlength=len(values)) > 0
    kept = shared[column]
    column, row = (np.cumsum(shared) - 1)[column[kept]], row[kept]
    order = np.argsort(column)
    column, row = column[order], row[order]
    total = np.zeros((len(one), len(two)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS_AT_ONCE]))
        table = np.zeros((len(sizes), COLUMNS_AT_ONCE), np.float32)
        table[row[part], column[part] - start] = 1
        total += table[:len(one)] @ table[len(one):].T
    return total.astype(np.int64)


def _in_blocks(items: DataFrame, group: str, value: str) -> DataFrame:
    """One row of items (id, block, value) for each pair of blocks of a group, and for each block alone if it is the only one.

    items: group, id, value and blocks, the number of blocks of the item's group.
    """
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block")
    met = items.select(group, "id", value, block, F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    return (met.groupBy(group, F.least("block", "other"), F.greatest("block", "other")).agg(F.collect_list(F.struct("id", "block", value)).alias("items"))
            .where("size(items) > 1").select("items"))


Sides = list[tuple[np.ndarray, np.ndarray]]
Compare = Callable[[pa.Array, Sides], tuple[np.ndarray, np.ndarray]]


def _links_in_blocks(compare: Compare):
    """As few pairs (a, b) as connect what compare finds in rows of items of one or two blocks.

    compare gets the values of many rows and, for each row, the places of both sides; it returns the
    places that belong together. Items of different blocks are compared if a row has two.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column(0)
            bounds = np.concatenate([[0], np.cumsum(items.value_lengths().to_numpy())])
            ids, block, values = items.flatten().flatten()
            ids, block, sides = ids.to_numpy(), block.to_numpy(), []
            for first, last in zip(bounds[:-1], bounds[1:]):
                other, places = block[first:last] != block[first:last].min(), np.arange(first, last)
                sides.append((places[~other], places[other]) if other.any() else (places, places))
            left, right = compare(values, sides)
            pairs = _connected(ids[left], ids[right])
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])
    return run


def _links_in_clusters(alikes: DataFrame, contents: DataFrame, linked: Compare) -> DataFrame:
    """Links (a, b) among all items that alike pairs connect."""
    members = components(alikes)
    members = members.unionByName(members.select(F.col("root").alias("id"), "root").distinct())
    clusters = saved(members.join(contents, "id").select("id", F.col("root").alias("cluster"), "content"), "clusters")
    values = F.greatest(F.size("content") if dict(contents.dtypes)["content"].startswith("array") else F.length("content"), F.lit(BLOCK_VALUES // CLUSTER_ITEMS))
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.sum(values) / BLOCK_VALUES).alias("blocks"))
    return _in_blocks(clusters.join(blocks, "cluster"), "cluster", "content").mapInArrow(_links_in_blocks(linked), "a long, b long")


def _alike_sketches(alike: Callable[[np.ndarray, np.ndarray], np.ndarray]):
    """Compares items by root and sketch; those with the same root need no link."""
    def compare(values: pa.Array, sides: Sides) -> tuple[np.ndarray, np.ndarray]:
        roots, sketches = values.flatten()
        roots, sketches, found = roots.to_numpy(), np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(max(len(values), 1), -1), [np.zeros((2, 0), np.int64)]
        for one, two in sides:
            left, right = np.nonzero((roots[one][:, None] != roots[two]) & alike(sketches[one], sketches[two]))
            found.append(np.stack([one[left], two[right]]))
        return tuple(np.concatenate(found, axis=1))
    return compare


def link(buckets: DataFrame, sketches: DataFrame, alike: Callable[[np.ndarray, np.ndarray], np.ndarray],
         check: Callable[[DataFrame], DataFrame], may_link: Callable[[Column, Column], Column], contents: DataFrame,
         linked: Compare) -> DataFrame:
    """(id, root) for every item that is linked with another one; root is the smallest id of its group.

    buckets: bucket, id, size; only buckets with several ids matter.
    sketches: id and sketch, a few bytes of equal length for all items.
    alike: says by two tables of sketches, one in each row, which pairs may be linked.
    check: gets a table of pairs (a, b) and returns those that are linked.
    may_link: says by two items' sizes whether a link is possible at all.
    contents: id and content (an array or a text) of all items, on which links depend alone.
    linked: gets many contents and the places of both sides of each comparison, and returns the places of
    links, or of as many as connect the same items.
    """
    links, labels, merged = None, None, 0
    for turn in range(MOST_ROUNDS + 1):
        members = buckets.withColumn("root", F.col("id")) if labels is None else \
            buckets.join(sized(labels), "id", "left").withColumn("root", F.coalesce("root", "id"))
        pick = F.col("id") if turn == 0 else F.xxhash64("id", F.lit(turn))
        shares = members.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.min(F.struct(pick.alias("order"), "id", "size")).alias("centre"))
        open_buckets = saved(
            shares.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("same"), F.count("*").alias("roots"),
                                         F.min(F.struct("centre", "root")).alias("centre"))
            .where("roots > 1").selectExpr("bucket", "n", "same", "centre.root other_root", "centre.centre.id other_id", "centre.centre.size other_size"), "open")
        rows, left = open_buckets.agg(F.sum("n"), F.sum((F.col("n") * F.col("n") - F.col("same")) / 2)).first()
        if not rows:
            break
        last = turn == MOST_ROUNDS or left <= PAIRS_PER_ITEM * rows or (turn > 0 and merged * LEAST_MERGED < rows)
        if last:
            # Pairs are compared inside the tasks, block by block; only those that connect alike items become rows.
            items = (members.join(open_buckets.select("bucket", F.ceil(F.col("n") / BLOCK_ITEMS).alias("blocks")), "bucket").join(sized(sketches, 200), "id")
                     .select("bucket", "id", "blocks", F.struct("root", "sketch").alias("item")))
            pairs = _in_blocks(items, "bucket", "item").mapInArrow(_links_in_blocks(_alike_sketches(alike)), "a long, b long").distinct()
        else:
            pairs = (members.join(open_buckets, "bucket").where("root <> other_root").where(may_link(F.col("size"), F.col("other_size")))
                     .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct())
        found = saved(_links_in_clusters(pairs, contents, linked) if last else check(pairs), "links")
        merged = found.count()
        if merged:
            links = found if links is None else links.union(found)
            labels = labels if last else components(links)
        if last:
            break
    if links is None:
        return buckets.sparkSession.createDataFrame([], "id long, root long")
    return components(links)
