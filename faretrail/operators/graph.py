"""Zone graphs built from silver trips: flow rank and route clusters.

Trips are first aggregated to one row per directed route, so the graphs hold
at most one edge per zone pair whatever the number of trips. The iterations
run as ordinary joins and aggregations over those small tables; every few
steps the lineage is cut with a reliable checkpoint (DataFrame.checkpoint in
the session's checkpoint folder), which keeps plans short and lets a lost
executor recompute only the last few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_COLUMNS, TripColumns, checkpoint_dir


def route_weights(silver: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """src, dst, w: trips per directed zone pair (self-loops kept)."""
    return silver.groupBy(
        F.col(cols.pickup_zone).alias("src"), F.col(cols.dropoff_zone).alias("dst")
    ).agg(F.count(F.lit(1)).alias("w"))


def _zones(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def zone_flow_rank(
    silver: DataFrame,
    damping: float = 0.85,
    max_steps: int = 400,
    tolerance: float = 2e-11,
    steps_per_checkpoint: int = 10,
    cols: TripColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Stationary visit share of a rider who follows trips (PageRank).

    r(v) = (1 - d)/N + d * (sum over u of r(u) w(u,v)/W(u) + dangling mass / N),
    where zones without outgoing trips spread their share evenly. Because
    dangling zones spread exactly like the teleport term, r is the solution x
    of x(v) = (1 - d)/N + d * sum over u of x(u) w(u,v)/W(u), scaled to sum to
    1; so each step is one join of the shares with the route table and one
    aggregation, with no global term. Iteration starts from the uniform
    vector and stops once the largest change over a block of steps is below
    tolerance; the remaining error is then at most d / (1 - d) times that
    change, which the default keeps far below a relative 1e-6.
    """
    spark = silver.sparkSession
    checkpoint_dir(spark)
    edges = route_weights(silver, cols).checkpoint()
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_total"))
    probs = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_total")).alias("p")).checkpoint()
    nodes = _zones(edges).checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "LocationID int, flow_rank double")
    base = F.lit((1.0 - damping) / n)
    x = nodes.select("node", base.alias("x"))
    def step(x: DataFrame) -> DataFrame:
        inflow = (
            x.withColumnRenamed("node", "src")
            .join(probs, "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("x") * F.col("p")).alias("_in"))
        )
        return nodes.join(inflow, "node", "left").select(
            "node", (base + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("x")
        )

    done = 0
    while done < max_steps:
        prev = x
        for _ in range(steps_per_checkpoint):
            x = step(x)
        x = x.checkpoint()
        done += steps_per_checkpoint
        change = (
            x.join(prev.select("node", F.col("x").alias("_old")), "node")
            .agg(F.max(F.abs(F.col("x") - F.col("_old"))))
            .first()[0]
        )
        if change is not None and change < tolerance:
            break
    else:
        raise RuntimeError(f"flow ranks did not settle within {max_steps} steps")
    total = F.sum("x").over(Window.partitionBy())
    return x.select(F.col("node").cast("int").alias("LocationID"), (F.col("x") / total).alias("flow_rank"))


def route_graph_components(
    silver: DataFrame,
    min_trips: int = 20,
    cols: TripColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Zones grouped into clusters joined by well-used routes.

    Two distinct zones are linked when trips between them, both directions
    together, number at least min_trips. Every zone seen in silver starts
    with its own id as label and repeatedly takes the smallest label among
    its neighbours until no label changes; the label is then the smallest
    zone id of its connected component.
    """
    spark = silver.sparkSession
    checkpoint_dir(spark)
    routes = route_weights(silver, cols).checkpoint()
    weights = routes.filter(F.col("src") != F.col("dst"))
    pair = weights.select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "w"
    ).groupBy("a", "b").agg(F.sum("w").alias("w"))
    strong = pair.filter(F.col("w") >= min_trips)
    links = strong.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(
        strong.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    ).checkpoint()
    labels = _zones(routes).select("node", F.col("node").alias("label")).checkpoint()
    while True:
        offered = links.join(labels.select(F.col("node").alias("src"), "label"), "src").select(
            F.col("dst").alias("node"), "label"
        )
        updated = (
            labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label")).checkpoint()
        )
        changed = (
            updated.join(labels.select("node", F.col("label").alias("_old")), "node")
            .filter(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").cast("int").alias("LocationID"),
        F.col("label").cast("int").alias("component_id"),
        F.col("component_size").cast("bigint"),
    )
