"""Near-duplicate documents by circulant MinHash, confirmed on their full shingle sets.

A document's set holds the hashes of all its runs of five words, A-Z in lower
case; a shorter text gives its whole word sequence as one. Two permutations
make the whole signature: one shuffles the shingles once, the other, shifted
by one place for each coordinate, gives that coordinate's minimum. Documents
that agree on all coordinates of a band are candidates, and a pair is linked
if its signatures agree enough and its sets' exact Jaccard similarity reaches
the threshold. With 30 bands of 5 coordinates, a pair at 0.75 is missed once
in 3,000 cases, and closer pairs less often still.

Documents with equal sets are one item from the start, so thousands of exact
copies cost no comparison.

Defined results: a text without words (null, empty or white space) has an
empty set and is linked with nothing. Repeated rows are copies of each other.
A document without an id takes part, and its component's id is the smallest
id there is among the others. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.linking import Sides, common_values, link, saved, shared_buckets, sized
from churnscope.llm.words import chunks, give_back_memory, mix, signed
from churnscope.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS = 30
BAND_ROWS = 5
PERCENT = 75
LEAST_AGREEMENT = 88   # of 150 coordinates; a pair at 0.75 has fewer once in 400,000 cases


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of all 32-bit values, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def signatures(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """size coordinates for each set that begins at a start and ends before the next."""
    out = np.empty((size, len(starts)), np.uint32)
    placed = _permute((shingles >> np.uint64(32)).astype(np.uint32))
    for shift in range(size):
        out[shift] = np.minimum.reduceat(_permute(placed + np.uint32(shift)), starts)
    return out


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For each chunk: its ids, every text's sorted distinct shingles, all shingles and their bounds."""
    give_back_memory()
    for batch in batches:
        for chunk in chunks(batch.column(1)):
            shingles, bounds = chunk.shingles(SHINGLE_WORDS)
            distinct = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                own = np.sort(shingles[a:b])
                distinct.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if b > a else own)
            yield batch.column(0)[chunk.first:chunk.last], distinct, shingles, bounds


def _item(distinct: list[np.ndarray]) -> np.ndarray:
    """A number for each set, equal for equal sets."""
    return signed(mix(np.array([mix(own + np.uint64(7)).sum() + np.uint64(len(own)) for own in distinct], np.uint64)))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, distinct, shingles, bounds in _sets(batches):
        sizes = np.array([len(own) for own in distinct])
        full = np.flatnonzero(sizes)
        bands, sketches = np.zeros((len(sizes), BANDS), np.uint64), [b""] * len(sizes)
        if len(full):
            rows = signatures(shingles, bounds[:-1][full], BANDS * BAND_ROWS).astype(np.uint64)
            for band in range(BANDS):
                value = np.full(len(full), band, np.uint64)
                for coordinate in rows[band * BAND_ROWS:(band + 1) * BAND_ROWS]:
                    value = mix(value + coordinate)
                bands[full, band] = value
            for text, sketch in zip(full, rows.astype(np.uint8).T):
                sketches[text] = sketch.tobytes()
        offsets = pa.array(np.where(sizes > 0, BANDS, 0).cumsum().astype(np.int32))
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), offsets])
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes.astype(np.int64)), pa.array(_item(distinct)),
             pa.ListArray.from_arrays(offsets, pa.array(signed(bands[full].ravel()))), pa.array(sketches, pa.binary())],
            ["doc_id", "n_shingles", "item", "bands", "sketch"])


def _list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, distinct, _, _ in _sets(batches):
        offsets = np.concatenate([[0], np.cumsum([len(own) for own in distinct])]).astype(np.int32)
        values = np.concatenate(distinct) if distinct else np.zeros(0, np.uint64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(_item(distinct)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(signed(values)))], ["id", "shingles"])


def _agree(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which sketches of one table agree with which of the other in enough places for a link."""
    return np.stack([(sketch == right).sum(axis=1) >= LEAST_AGREEMENT for sketch in left])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs a, b whose sketches agree in enough places for a link."""
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, BANDS * BAND_ROWS) for k in (2, 3))
        yield batch.select([0, 1]).filter(pa.array((left == right).sum(axis=1) >= LEAST_AGREEMENT))


def _linked(contents: pa.Array, sides: Sides) -> tuple[np.ndarray, np.ndarray]:
    """The places of all sets that are similar enough for a link."""
    sets, found = [values.values.to_numpy() for values in contents], [np.zeros((2, 0), np.int64)]
    sizes = np.array([len(values) for values in sets])
    for one, two in sides:
        common = common_values([sets[k] for k in one], [sets[k] for k in two])
        left, right = np.nonzero(100 * common >= PERCENT * (sizes[one][:, None] + sizes[two] - common))
        found.append(np.stack([one[left], two[right]]))
    return tuple(np.concatenate(found, axis=1))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """documents (doc_id, text) as doc_id, n_shingles, component_id (smallest doc_id reachable) and kept."""
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    signed_docs = saved(texts.mapInArrow(_sign, "doc_id long, n_shingles long, item long, bands array<long>, sketch binary"), "signatures")
    items = (signed_docs.where("n_shingles > 0").groupBy("item")
             .agg(F.min("doc_id").alias("first_id"), F.any_value("n_shingles").alias("size"), F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch")))
    buckets = shared_buckets(items.select(F.col("item").alias("id"), "size", F.explode("bands").alias("bucket")))
    crowded = saved(items.join(sized(saved(buckets.select(F.col("id").alias("item")).distinct(), "crowded-ids")), "item")
                    .select(F.col("item").alias("id"), "first_id", "sketch"), "crowded")
    sets = saved(texts.join(sized(crowded.select("first_id")), F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
                 .mapInArrow(_list_sets, "id long, shingles array<long>"), "sets")

    def check(pairs: DataFrame) -> DataFrame:
        sketches = sized(crowded.select("id", "sketch"), row_bytes=200)
        alike = saved(pairs.join(sketches.select(F.col("id").alias("a"), F.col("sketch").alias("left")), "a")
                      .join(sketches.select(F.col("id").alias("b"), F.col("sketch").alias("right")), "b")
                      .select("a", "b", "left", "right").mapInArrow(_alike, "a long, b long"), "alike")
        common = F.size(F.array_intersect("left", "right"))
        return (alike.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
                .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
                .where(100 * common >= PERCENT * (F.size("left") + F.size("right") - common)).select("a", "b"))

    groups = link(buckets, crowded.select("id", "sketch"), _agree, check,
                  lambda a, b: 100 * F.least(a, b) >= PERCENT * F.greatest(a, b), sets.withColumnRenamed("shingles", "content"), _linked)
    rooted = (items.select("item", "first_id").join(groups, F.col("item") == F.col("id"), "left")
              .withColumn("root", F.coalesce("root", "item")))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = rooted.join(first, "root").select("item", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (signed_docs.drop("bands", "sketch").join(found, "item", "left").withColumn("component_id", component)
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with all its columns, and every document without words."""
    numbered = saved(documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "numbered")
    gone = saved(near_duplicates(numbered.select(F.col("row").alias("doc_id"), "document.text")).where("not kept").select(F.col("doc_id").alias("row")), "gone")
    return numbered.join(sized(gone), "row", "left_anti").select("document.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate component, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
