"""Near-duplicate documents by a metric-space join on word-shingle sets.

1 minus the Jaccard similarity is a metric. Documents with equal sets are
first folded into one. MinHash keys cut the rest into regions; regions of the
same documents count once. A region that fits into a task is settled there:
pivots are compared with all documents whose distance to the region's first
pivot differs by no more than the radius, as the triangle inequality rules out
the others, until every document outside the largest group has been a pivot. A
larger region is first cut by the distance to its pivot, and documents near a
cut go to both sides. Documents close to the pivot are linked through it, so
they need no comparison with each other.

All comparisons use the whole sets, so no false link is made. Two sets at the
similarity of 0.8 meet in no region with a chance of (1 - 0.8**4)**32, about
5e-8; more similar ones with less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import checkpoint_dir
from ..sources.lookups import lookup_join
from .components import connected_components
from .word_hashes import mix, shingle_sets, text_chunks

BANDS, ROWS = 32, 4
REGION_DOCS, REGION_SHINGLES = 2_000, 4_000_000
SLICES = 4
_SEEDS = np.random.default_rng(3).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _region_keys(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One key per band for each non-empty set: a hash of ROWS minimum hashes."""
    keys = np.empty((len(starts), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        key = np.full(len(starts), band, dtype=np.uint64)
        for row in range(ROWS):
            seed = _SEEDS[band * ROWS + row]
            key = mix(key + np.minimum.reduceat((sets ^ (seed >> np.uint64(7))) * seed, starts))
        keys[:, band] = key
    return keys


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch.column("text")):
                sets, ends = shingle_sets(data, offsets, size)
                counts = np.diff(ends)
                filled = np.flatnonzero(counts)
                starts = ends[:-1][filled]
                marks = np.zeros((high - low, 2), dtype=np.uint64)
                keys = np.zeros((len(filled), BANDS), dtype=np.uint64)
                if len(filled):
                    marks[filled, 0] = np.add.reduceat(mix(sets), starts)
                    marks[filled, 1] = np.add.reduceat(mix(sets ^ _SEEDS[0]), starts)
                    keys = _region_keys(sets, starts)
                ends = np.concatenate(([0], np.cumsum(np.where(counts > 0, BANDS, 0)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(low, high - low),
                        pa.array(counts, pa.int64()),
                        pa.array(marks[:, 0].view(np.int64)),
                        pa.array(marks[:, 1].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64))),
                    ],
                    names=["id", "n_shingles", "mark", "mark2", "regions"],
                )

    return run


def _sets(size: int):
    """The shingle hashes of each text, sorted, as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch.column("text")):
                sets, ends = shingle_sets(data, offsets, size)
                rows = [sets[a:b].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(low, high - low), pa.array(rows, pa.binary())], names=["id", "shingles"])

    return run


def _from_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared and united shingle counts of each document and its region's pivot."""
    for batch in batches:
        shared, united = [], []
        for raw, pivot in zip(batch.column("shingles").to_pylist(), batch.column("pivot_shingles").to_pylist()):
            both = np.sort(np.frombuffer(raw + pivot, dtype=np.uint64))
            shared.append(int(np.count_nonzero(both[1:] == both[:-1])))
            united.append(len(both) - shared[-1])
        kept = [batch.column(c) for c in ("region", "pivot", "id", "n_shingles")]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(shared, pa.int64()), pa.array(united, pa.int64())], names=["region", "pivot", "id", "n_shingles", "shared", "united"]
        )


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A group number for each set, equal for sets that are linked by similarities of percent or more."""
    sizes = np.array([len(s) for s in sets])
    values, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    held = np.zeros(len(values), dtype=bool)

    def shared_with(pivot: int, low: int, high: int) -> np.ndarray:
        own = tokens[starts[pivot] : starts[pivot + 1]]
        held[own] = True
        shared = np.add.reduceat(held[tokens[starts[low] : starts[high]]], starts[low:high] - starts[low], dtype=np.int64)
        held[own] = False
        return shared

    shared = shared_with(0, 0, len(sets))
    distance = 1 - shared / (sizes[0] + sizes - shared)
    order = np.argsort(distance, kind="stable")
    tokens = np.concatenate([tokens[starts[i] : starts[i + 1]] for i in order.tolist()])
    sizes, distance = sizes[order], distance[order]
    starts = np.concatenate(([0], np.cumsum(sizes)))

    groups, waiting = np.arange(len(sets)), np.ones(len(sets), dtype=bool)
    radius = 1 - percent / 100 + 1e-9
    while True:
        outside = np.flatnonzero(waiting & (groups != np.bincount(groups).argmax()))
        if not len(outside):
            break
        pivot = int(outside[0])
        waiting[pivot] = False
        low, high = np.searchsorted(distance, (distance[pivot] - radius, distance[pivot] + radius), side="left").tolist()
        high = max(high, pivot + 1)
        shared = shared_with(pivot, low, high)
        close = 100 * shared >= percent * (sizes[pivot] + sizes[low:high] - shared)
        joined = np.unique(groups[low:high][close])
        groups[np.isin(groups, joined)] = joined[0]
    out = np.empty_like(groups)
    out[order] = groups
    return out


def _settle(percent: int):
    """Links within each region, from each group's smallest document to its others. Rows must come region by region."""

    def links(ids: list[int], raw: list[bytes]) -> Iterator[tuple[int, int]]:
        groups = link_sets([np.frombuffer(r, dtype=np.uint64) for r in raw], percent).tolist()
        least: dict[int, int] = {}
        for i, group in zip(ids, groups):
            least[group] = min(i, least.get(group, i))
        return ((least[group], i) for i, group in zip(ids, groups) if i != least[group])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, ids, raw = None, [], []
        for batch in batches:
            found: set[tuple[int, int]] = set()
            for at, i, shingles in zip(*(batch.column(c).to_pylist() for c in ("region", "id", "shingles"))):
                if at != region:
                    if len(ids) > 1:
                        found.update(links(ids, raw))
                    region, ids, raw = at, [], []
                ids.append(i)
                raw.append(shingles)
            yield _pairs(found)
        if len(ids) > 1:
            yield _pairs(set(links(ids, raw)))

    return run


def _pairs(found: set[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], names=["src", "dst"])


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    similarity_percent: int = 80,
    region_docs: int = REGION_DOCS,
) -> DataFrame:
    """Group documents whose shingle sets are linked by a Jaccard similarity of the given percentage.

    Returns one row per input row: id_col, n_shingles and component_id, the
    smallest id reachable by links. Null, empty and blank texts have no
    shingles and stand alone; texts shorter than a shingle count as one whole
    shingle. Rows that share an id count as linked with each other. Rows with a
    null id are kept with a null component. Other columns are ignored. A task
    settles at most about region_docs different texts at once.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = texts.mapInArrow(
        _describe(shingle_words), "id long, n_shingles long, mark long, mark2 long, regions array<long>"
    ).checkpoint()
    filled = described.filter("id IS NOT NULL AND n_shingles > 0")
    mark = ["mark", "mark2"]
    heads = filled.groupBy(*mark).agg(F.min("id").alias("id"), F.max("n_shingles").alias("n_shingles"), F.max("regions").alias("regions")).checkpoint()

    cells = heads.select("id", "n_shingles", F.explode("regions").alias("region"))
    members = F.sum(F.xxhash64("id").cast("decimal(38,0)"))
    regions = cells.groupBy("region").agg(F.count(F.lit(1)).alias("docs"), F.sum("n_shingles").alias("shingles"), members.alias("members"))
    regions = regions.filter("docs > 1").groupBy("docs", "shingles", "members").agg(F.min("region").alias("region")).checkpoint()
    cells = lookup_join(cells, regions.select("region", "docs", "shingles"), "region", "inner").checkpoint()
    sets = lookup_join(texts, cells.select("id").distinct(), "id", "left_semi").mapInArrow(_sets(shingle_words), "id long, shingles binary").checkpoint()

    fits = (F.col("docs") <= region_docs) & (F.col("shingles") <= REGION_SHINGLES)
    small, large = cells.filter(fits).select("region", "id"), cells.filter(~fits).select("region", "id", "n_shingles")
    links = _repeated_ids(filled, heads)
    if not large.isEmpty():
        measured = _measure_from_pivots(large, sets)
        close = F.col("shared") * 100 >= F.col("united") * similarity_percent
        links = links.union(measured.filter(close).select("pivot", "id"))
        small = small.union(_cut_by_distance(measured, 1 - similarity_percent / 100, region_docs))
    settled = small.join(sets, "id").repartition("region").sortWithinPartitions("region").mapInArrow(_settle(similarity_percent), "src long, dst long")
    groups = connected_components(links.union(settled))

    known = heads.select(*mark, "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(*mark, F.coalesce("component", "id").alias("component"))
    alone = described.filter("id IS NULL OR n_shingles = 0").select("id", "n_shingles", "id")
    return filled.join(known, mark).select("id", "n_shingles", "component").union(alone).toDF(id_col, "n_shingles", "component_id")


def _repeated_ids(filled: DataFrame, heads: DataFrame) -> DataFrame:
    """Links between the different texts of one id."""
    repeated = filled.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select("id")
    rows = lookup_join(filled.select("id", "mark", "mark2"), repeated, "id", "left_semi")
    return rows.join(heads.select("mark", "mark2", F.col("id").alias("head")), ["mark", "mark2"]).select(F.col("head").alias("src"), F.col("id").alias("dst"))


def _measure_from_pivots(cells: DataFrame, sets: DataFrame) -> DataFrame:
    pivots = cells.groupBy("region").agg(F.min("id").alias("pivot"))
    one_each = sets.groupBy(F.col("id").alias("pivot")).agg(F.max("shingles").alias("pivot_shingles"))
    with_pivot = lookup_join(cells.join(sets, "id"), pivots.join(one_each, "pivot"), "region", "inner", max_broadcast_rows=1_000)
    return with_pivot.mapInArrow(_from_pivot, "region long, pivot long, id long, n_shingles long, shared long, united long").checkpoint()


def _cut_by_distance(measured: DataFrame, radius: float, region_docs: int) -> DataFrame:
    """Smaller regions such that any two documents within the radius share one, unless both are linked to the pivot.

    A slice holds distances within a part of the radius, and is dealt into
    blocks. Every two blocks whose slices are near enough make a region.
    """
    distance = 1 - F.col("shared") / F.col("united")
    sliced = measured.select("region", "id", "n_shingles", F.floor(distance / (radius / SLICES)).alias("slice"))
    load = F.greatest(F.count(F.lit(1)) * 2 / region_docs, F.sum("n_shingles") * 2 / REGION_SHINGLES)
    sizes = sliced.groupBy("region", "slice").agg(F.ceil(load).alias("parts")).checkpoint()
    dealt = lookup_join(sliced, sizes, ["region", "slice"], "inner").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))

    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    blocks = sizes.withColumn("part", parts).select("region", F.struct("slice", "part").alias("block"))
    pairs = blocks.join(blocks.withColumnRenamed("block", "far"), "region").filter(
        (F.col("block") <= F.col("far")) & (F.col("far.slice") - F.col("block.slice") <= SLICES + 1) & (F.col("far.slice") >= SLICES)
    )
    both = F.explode(F.array_distinct(F.array("block", "far"))).alias("block")
    cells = pairs.select("region", F.xxhash64("region", "block", "far").alias("cell"), both)
    return lookup_join(dealt.select("region", F.struct("slice", "part").alias("block"), "id"), cells, ["region", "block"], "inner").select("cell", "id")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity 0.8 or more."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near copies of an earlier one: each group keeps its smallest id.

    Rows with a null id are kept; of rows that share an id, all stay if the id stays.
    """
    groups = near_duplicate_groups(docs, id_col, text_col)
    copies = groups.filter(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(copies, id_col, "left_anti")
