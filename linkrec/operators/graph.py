"""Link graph statistics and cleaning over an edge frame ``src, dst`` (a directed multigraph).

Vertices are the ids that occur in any edge. Degrees come from one aggregation over both
endpoints of every edge (map-side partial sums, so hub vertices do not overload a task),
instead of two aggregations and two outer joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrec.operators.skew import DEFAULT_SUPPORT, frequent_values_of, split_hot_join
from linkrec.session import checkpoint_root

DEFAULT_MAX_RATE = 20


def endpoints(edges: DataFrame) -> DataFrame:
    """``id``: both endpoints of every edge, one row each (two rows per edge)."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id"))


def graph_size(edges: DataFrame) -> DataFrame:
    """``n_vertices, n_edges``: distinct endpoints, and edges including repeats and self-loops."""
    ids = endpoints(edges).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return ids.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_vertices"),
        F.expr("coalesce(sum(n), 0) div 2").alias("n_edges"),
    )


def approx_graph_size(edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``n_vertices`` estimated with HyperLogLog++ in one pass, and the exact ``n_edges``."""
    return endpoints(edges).agg(
        F.approx_count_distinct("id", rsd).cast("bigint").alias("n_vertices"),
        F.expr("count(1) div 2").alias("n_edges"),
    )


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """``id, in_degree, out_degree, out_rate`` for every vertex.

    Repeated edges count each time and a self-loop adds one to both degrees. ``out_rate`` is
    ``out_degree div in_degree`` (integer division), 0 when ``in_degree`` is 0.
    """
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
    )))
    deg = ends.groupBy("id").agg(F.sum("i").cast("bigint").alias("in_degree"),
                                 F.sum("o").cast("bigint").alias("out_degree"))
    rate = F.when(F.col("in_degree") > 0, F.expr("out_degree div in_degree")).otherwise(F.lit(0)).cast("bigint")
    return deg.withColumn("out_rate", rate)


def surviving_vertices(degrees: DataFrame, max_rate: int = DEFAULT_MAX_RATE) -> DataFrame:
    """Vertices with in > 0, out > 0 and ``out_rate <= max_rate``, judged on the given degrees."""
    return degrees.where((F.col("in_degree") > 0) & (F.col("out_degree") > 0) & (F.col("out_rate") <= max_rate))


def clean_graph(edges: DataFrame, max_rate: int = DEFAULT_MAX_RATE,
                hot_support: float | None = DEFAULT_SUPPORT) -> tuple[DataFrame, DataFrame]:
    """``(vertices, edges)`` after one pass of cleaning on the original degrees.

    ``vertices`` are the survivors with their original degrees (a survivor may be left
    without edges); ``edges`` are the input edges, repeats kept, with both ends surviving.
    The survivor set is keyed like the degree aggregation, so the two semi joins shuffle
    only the edge side. Edges of hub vertices, which hold more than ``hot_support`` of
    the edge ends, are spread over several portions. The survivors are checkpointed, as both
    joins and most callers' counts read them.
    """
    vertices = surviving_vertices(vertex_degrees(edges), max_rate)
    if not edges.isStreaming:
        checkpoint_root(edges.sparkSession)
        vertices = vertices.checkpoint()
    ids = vertices.select("id")
    hot_src = hot_dst = None
    if hot_support is not None and not edges.isStreaming:
        hot = frequent_values_of(edges, ["src", "dst"], hot_support)
        hot_src, hot_dst = hot["src"], hot["dst"]
    by_src = split_hot_join(edges, ids.withColumnRenamed("id", "src"), "src", "left_semi", hot_src)
    kept = split_hot_join(by_src, ids.withColumnRenamed("id", "dst"), "dst", "left_semi", hot_dst)
    return vertices, kept.select("src", "dst")


def clean_graph_counts(edges: DataFrame, max_rate: int = DEFAULT_MAX_RATE) -> DataFrame:
    """``n_vertices, n_edges``: survivors (isolated ones included) and kept edges."""
    vertices, kept = clean_graph(edges, max_rate)
    nv = vertices.agg(F.count(F.lit(1)).alias("n_vertices"))
    ne = kept.agg(F.count(F.lit(1)).alias("n_edges"))
    return nv.select(F.col("n_vertices").cast("bigint"), ne.scalar().cast("bigint").alias("n_edges"))


def out_rate_histogram(edges: DataFrame, limit: int = 100) -> DataFrame:
    """``out_rate, n``: vertices per rate for the ``limit`` highest rates, highest first."""
    hist = vertex_degrees(edges).groupBy("out_rate").agg(F.count(F.lit(1)).alias("n"))
    return hist.orderBy(F.desc("out_rate")).limit(limit)


def edge_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """``src, dst, n_before, n_after``: the pairs of vertices whose number of edges differs between two graphs."""
    sides = before.select("src", "dst", F.lit(1).alias("x"), F.lit(0).alias("y")).unionByName(
        after.select("src", "dst", F.lit(0).alias("x"), F.lit(1).alias("y")))
    counts = sides.groupBy("src", "dst").agg(F.sum("x").alias("n_before"), F.sum("y").alias("n_after"))
    return counts.where("n_before <> n_after")


def number_vertices(vertices: DataFrame) -> DataFrame:
    """``id, node``: the vertices numbered from 0 without gaps, in no particular order.

    Rows are numbered within their partition and shifted by the sizes of the partitions before,
    so only one row per partition is brought together.
    """
    checkpoint_root(vertices.sparkSession)
    placed = vertices.select("id", F.monotonically_increasing_id().alias("at")).checkpoint()
    part = F.shiftright("at", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))
    return placed.withColumn("part", part).join(F.broadcast(starts), "part").select(
        "id", (F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))).alias("node"))


def renumber_edges(edges: DataFrame, numbers: DataFrame) -> DataFrame:
    """``src, dst`` with both ends replaced by their ``node`` of :func:`number_vertices`."""
    hot = frequent_values_of(edges, ["src", "dst"])
    for end in ("src", "dst"):
        named = numbers.select(F.col("id").alias(end), F.col("node").alias(f"{end}_node"))
        edges = split_hot_join(edges, named, end, "inner", hot[end])
    return edges.select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst"))


def link_importance(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3, steps: int = 4) -> DataFrame:
    """``id, rank``: the chance of meeting each vertex on an endless walk along the edges.

    The walk follows a random edge with chance ``damping`` and else, or where no edge starts, goes on at
    a random vertex; ranks sum to 1. Going on from ends of the graph adds the same to every vertex, so
    it is left out of the rounds and comes back when the result is scaled to the sum 1.

    Repeated edges are merged with a weight first. Every ``steps`` rounds the ranks are checkpointed;
    the rounds end when none changed by more than ``tolerance`` of itself in the last one.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    links = pairs.join(out, "src").select("src", "dst", (damping * F.col("n") / F.col("out")).alias("share")).checkpoint()
    ranks = endpoints(edges).distinct().select("id", F.lit(1.0).alias("x")).checkpoint()
    while not ranks.isEmpty():
        for _ in range(steps):
            passed = links.join(ranks.select(F.col("id").alias("src"), "x"), "src").groupBy(F.col("dst").alias("id")).agg(
                F.sum(F.col("x") * F.col("share")).alias("met"))
            ranks = ranks.select("id", F.col("x").alias("before")).join(passed, "id", "left").select(
                "id", (1 + F.coalesce("met", F.lit(0.0))).alias("x"), "before")
        ranks = ranks.checkpoint()
        if ranks.agg(F.max(F.abs(F.col("x") - F.col("before")) / F.col("x"))).first()[0] <= tolerance:
            break
    return ranks.select("id", (F.col("x") / ranks.agg(F.sum("x")).scalar()).alias("rank"))
