"""Near-duplicate embeddings through navigable small-world graphs.

The vectors are dealt into shards, and each shard gets a hierarchical graph:
every layer links a vector with close ones, and each higher layer holds a
sixteenth of the one below. Every vector is searched in every shard, from the
top layer down, with a beam of the best candidates. Each task compares its beam
with an exhaustive search for the matches of some of its queries and doubles it
until the recall is right; a beam that is full of matches is doubled for its
query. Matches are verified by their cosine in double precision and counted; a
task passes on only as many links as connect its groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import checkpoint_dir
from .components import connected_components

LINKS, SHRINK, SMALLEST = 24, 16, 64
BEAM, STEP, BLOCK = 48, 4, 256
RECALL, AUDITED = 0.99, 512
SLICE_VECTORS = 100_000


def search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Best candidates (ids and similarities, best first) of each query within one layer."""
    n, rows = len(vectors), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), n + 1), dtype=bool)
    seen[:, n] = True
    ids = np.full((len(queries), beam), n)
    near = np.full((len(queries), beam), -2.0, dtype=np.float32)
    done = np.ones((len(queries), beam), dtype=bool)
    fresh = entries
    while True:
        fresh = np.sort(fresh, axis=1)
        fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = n
        new = ~seen[rows, fresh]
        seen[rows, fresh] = True
        found = np.full(fresh.shape, -2.0, dtype=np.float32)
        query, at = np.nonzero(new)
        found[query, at] = np.einsum("ij,ij->i", vectors[fresh[query, at]], queries[query])
        ids, near = np.concatenate((ids, fresh), axis=1), np.concatenate((near, found), axis=1)
        done = np.concatenate((done, ~new), axis=1)
        best = np.argsort(-near, axis=1)[:, :beam]
        ids, near, done = ids[rows, best], near[rows, best], done[rows, best]
        open_ = np.where(done, -3.0, near)
        chosen = np.argsort(-open_, axis=1)[:, :STEP]
        usable = open_[rows, chosen] > -2.0
        if not usable.any():
            return ids, near
        done[rows, chosen] = True
        nodes = np.where(usable, ids[rows, chosen], n)
        fresh = links[nodes].reshape(len(queries), -1)


def _descend(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Search the layers from the smallest to the largest; each starts where the one above ended."""
    entries = np.tile(np.arange(min(SMALLEST, len(vectors))), (len(queries), 1))
    for links in layers[:-1]:
        found, _ = search(vectors[: len(links) - 1], links, queries, entries, 16)
        entries = np.where(found < len(links) - 1, found, 0)
    return search(vectors, layers[-1], queries, entries, beam)


def build_layers(vectors: np.ndarray) -> list[np.ndarray]:
    """Link lists of each layer, smallest layer first. A layer holds the first vectors, so their order must be random.

    Vectors are added in growing batches; each new one is linked both ways with
    the closest ones found, and a full list keeps its closest half and its oldest links.
    """
    sizes = [len(vectors)]
    while sizes[-1] > SMALLEST * SHRINK:
        sizes.append(sizes[-1] // SHRINK)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size + 1, LINKS), size)
        layers.append(links)
        done = 0
        while done < size:
            end = min(size, max(SMALLEST, done + min(done, 1024)))
            batch = vectors[done:end]
            within = batch @ batch.T
            np.fill_diagonal(within, -2.0)
            ids, near = np.arange(done, end)[None, :].repeat(end - done, 0), within
            if done:
                usable = np.where(links[:done] < done, links[:done], done)
                older = [*layers[:-1], np.concatenate((usable, np.full((1, LINKS), done)))]
                upper = [layer for layer in older[:-1] if len(layer) - 1 <= done]
                found, sims = _descend(vectors[:done], [*upper, older[-1]], batch, 32)
                ids, near = np.concatenate((ids, found), axis=1), np.concatenate((near, sims), axis=1)
            best = np.argsort(-near, axis=1)[:, : LINKS // 2]
            rows = np.arange(end - done)[:, None]
            chosen = np.where(near[rows, best] > -2.0, ids[rows, best], size)
            links[done:end, : chosen.shape[1]] = chosen
            _link_back(vectors, links, np.repeat(np.arange(done, end), chosen.shape[1]), chosen.ravel(), size)
            done = end
    return layers


def _link_back(vectors: np.ndarray, links: np.ndarray, source: np.ndarray, target: np.ndarray, size: int) -> None:
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nodes, first = np.unique(target, return_index=True)
    for node, low, high in zip(nodes.tolist(), first.tolist(), [*first[1:].tolist(), len(target)]):
        if node == size:
            continue
        have = links[node][links[node] < size]
        every = np.concatenate((have, np.setdiff1d(source[low:high], have)))
        if len(every) > LINKS:
            order = np.argsort(-(vectors[every] @ vectors[node]), kind="stable")
            close = order[: LINKS // 2]
            every = np.concatenate((every[close], every[np.sort(order[LINKS // 2 :])[: LINKS - len(close)]]))
        links[node, : len(every)] = every
        links[node, len(every) :] = size


def _read(column: pd.Series, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.float64).reshape(-1, dims)


def _build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("place")
    layers = build_layers(_read(rows["vector"], key[0]).astype(np.float32))
    return pd.DataFrame(
        {
            "dims": [key[0]],
            "shard": [key[1]],
            "ids": [rows["id"].to_numpy(np.int64).tobytes()],
            "copies": [rows["copies"].to_numpy(np.int64).tobytes()],
            "vectors": [b"".join(rows["vector"])],
            "layers": [[layer.astype(np.int32).tobytes() for layer in layers]],
        }
    )


def connecting_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per node that connects the same groups as the links a - b do."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while True:
        lower = np.minimum(least[a], least[b])
        after = least.copy()
        np.minimum.at(after, a, lower)
        np.minimum.at(after, b, lower)
        after = after[after]
        if (after == least).all():
            break
        least = after
    moved = least != np.arange(len(nodes))
    return nodes[least[moved]], nodes[moved]


def _search_shard(least: float):
    def matches(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Query and vector numbers whose similarity reaches least; full beams are doubled."""
        waiting = np.arange(len(queries))
        while len(waiting):
            again = []
            width = max(1, min(BLOCK, (1 << 21) // beam // 8))
            for low in range(0, len(waiting), width):
                block = waiting[low : low + width]
                if beam >= len(vectors):
                    ids, near = np.arange(len(vectors))[None, :].repeat(len(block), 0), queries[block] @ vectors.T
                else:
                    ids, near = _descend(vectors, layers, queries[block], beam)
                full = (near[:, -1] >= least) & (beam < len(vectors))
                again.append(block[full])
                query, at = np.nonzero((near >= least) & ~full[:, None])
                yield block[query], ids[query, at]
            waiting, beam = np.concatenate(again), beam * 2

    def run(key: tuple, queries: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(graph):
            return pd.DataFrame({"src": [], "dst": [], "n": []})
        dims = key[0]
        exact = _read(graph["vectors"], dims)
        vectors = exact.astype(np.float32)
        layers = [np.frombuffer(layer, dtype=np.int32).reshape(-1, LINKS).astype(np.int64) for layer in graph["layers"][0]]
        ids, copies = (np.frombuffer(graph[c][0], dtype=np.int64) for c in ("ids", "copies"))
        own = queries["id"].to_numpy(np.int64)
        precise = _read(queries["vector"], dims)
        rough = precise.astype(np.float32)
        beam = _audited_beam(vectors, layers, rough, least)
        count, links = np.zeros(len(own), dtype=np.int64), [np.zeros((2, 0), dtype=np.int64)]
        for query, at in matches(vectors, layers, rough, beam):
            close = (np.einsum("ij,ij->i", precise[query], exact[at]) >= least + 1e-4) & (own[query] != ids[at])
            query, at = query[close], at[close]
            np.add.at(count, query, copies[at])
            links.append(np.stack(connecting_links(own[query], ids[at])))
        src, dst = connecting_links(*np.concatenate(links, axis=1))
        some = count > 0
        return pd.DataFrame(
            {
                "src": np.concatenate((src, own[some])),
                "dst": np.concatenate((dst, own[some])),
                "n": np.concatenate((np.zeros(len(src), dtype=np.int64), count[some])),
            }
        )

    return run


def _audited_beam(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, least: float) -> int:
    """A beam that finds the closest matches of evenly chosen queries, as an exhaustive search does."""
    chosen = queries[np.linspace(0, len(queries) - 1, min(len(queries), AUDITED)).astype(int)]
    near = chosen @ vectors.T
    closest = np.argsort(-near, axis=1)[:, :3]
    match = np.take_along_axis(near, closest, axis=1) >= least
    beam = BEAM
    while beam < len(vectors) and match.any():
        found, _ = _descend(vectors, layers, chosen, beam)
        if (closest[:, :, None] == found[:, None, :]).any(axis=2)[match].mean() >= RECALL:
            break
        beam *= 2
    return beam


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sizes, vectors = [], [], []
        for number, value in zip(batch.column("id").to_pylist(), batch.column("vector")):
            raw = value.as_py()
            if number is None or not raw or None in raw:
                continue
            vector = np.array(raw, dtype=np.float64)
            top = np.abs(vector).max()
            if np.isfinite(top) and top > 0:
                vector = vector / top
                ids.append(number)
                sizes.append(len(vector))
                vectors.append((vector / np.sqrt(vector @ vector)).tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(vectors, pa.binary())], names=["id", "dims", "vector"]
        )


def link_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least_cosine: float = 0.9, shard_vectors: int = 50_000
) -> DataFrame:
    """Link vectors with a cosine of least_cosine or more: id_col, n_links, component_id, kept.

    n_links counts the other vectors linked directly, component_id is the
    smallest id reachable by links, and kept marks it. Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing; nor do
    vectors of different lengths. Vectors of equal direction are searched once
    and counted by their number, so a vector with many copies costs no more than
    another. Of rows that share an id, the greatest unit vector counts for all.
    shard_vectors bounds a shard's size.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    given = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    units = given.mapInArrow(_unit_vectors, "id long, dims int, vector binary")
    units = units.groupBy("id").agg(F.max(F.struct("dims", "vector")).alias("unit")).select("id", "unit.*", F.md5("unit.vector").alias("key")).checkpoint()
    equal = units.groupBy("key").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("copies")).checkpoint()
    heads = units.drop("key").join(equal.select(F.col("head").alias("id"), "copies"), "id").checkpoint()
    found = _search(heads, equal.count(), least_cosine, shard_vectors)

    others = found.filter("n > 0").groupBy(F.col("src").alias("head")).agg(F.sum("n").alias("others"))
    links = found.filter("n = 0").select("src", "dst")
    groups = connected_components(links).withColumnRenamed("node", "head")
    known = equal.join(others, "head", "left").join(groups, "head", "left").select(
        "key", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "head").alias("component")
    )
    component = F.coalesce("component", "id")
    return (
        given.select("id")
        .join(units.select("id", "key").join(known, "key").drop("key"), "id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
    )


def _search(units: DataFrame, n: int, least_cosine: float, shard_vectors: int) -> DataFrame:
    """src, dst and n: links that connect the n unit vectors with a cosine of least_cosine or more (n is 0), and their number in a shard for each (src = dst)."""
    shards, slices = max(6, ceil(n / shard_vectors)), max(2, ceil(n / SLICE_VECTORS))
    place = F.xxhash64("id", F.lit("shard"))
    dealt = units.withColumn("place", place).withColumn("shard", F.pmod("place", F.lit(shards)).cast("int"))
    graphs = dealt.groupBy("dims", "shard").applyInPandas(
        _build, "dims int, shard int, ids binary, copies binary, vectors binary, layers array<binary>"
    ).checkpoint()
    searched = units.drop("copies").withColumn("slice", F.pmod(F.xxhash64("id", F.lit("slice")), F.lit(slices)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    )
    whole = graphs.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    keys = ("dims", "shard", "slice")
    found = searched.groupBy(*keys).cogroup(whole.groupBy(*keys)).applyInPandas(_search_shard(least_cosine - 1e-4), "src long, dst long, n long")
    return found.checkpoint()


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings by a cosine of 0.9 or more."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
