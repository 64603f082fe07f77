"""Connected components of a link graph, as iterative DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.session import remove_own, work_dir


def star_edges(members: DataFrame, node: str, attrs: list[str]) -> DataFrame:
    """Edges linking every node to the least node sharing the same attribute value.

    Each group of k nodes with one value gives k-1 edges to its least member (a star), never all k^2
    pairs, so a value shared by a large share of the nodes stays linear. NULL values link nothing. All
    attributes are handled in one pass: (attribute, value) pairs are stacked, the least member of each
    is found with a map-side partial minimum, and members are joined to it.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("a"), F.col(a).cast("string").alias("v")) for i, a in enumerate(attrs)])
    stacked = members.select(F.col(node).alias("src"), F.explode(pairs).alias("_p")).select(
        "src", F.col("_p.a").alias("_a"), F.col("_p.v").alias("_v")).where(F.col("_v").isNotNull())
    centre = stacked.groupBy("_a", "_v").agg(F.min("src").alias("dst"))
    return stacked.join(centre, ["_a", "_v"]).where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node (column ``id``) with the least node id of its connected component.

    Nodes without an edge keep their own id. See :func:`component_labels` for the method.
    """
    labels = component_labels(edges).select(F.col("id").alias("_linked"), "label")
    return nodes.select("id").distinct().join(labels, F.col("id") == F.col("_linked"), "left").select(
        "id", F.coalesce("label", "id").alias("label"))


def component_labels(edges: DataFrame) -> DataFrame:
    """The component label of every node that ``edges`` (``src``, ``dst``) links to another one.

    Alternating large-star and small-star contraction: each step hangs a node's neighbours on the least
    node it knows, so every component shrinks to a star around its least member in about log(n) rounds,
    whatever the shape of the graph; long chains take no more rounds than compact groups. The loop ends
    when a round changes nothing. A round is two joins of the edges with one least neighbour per node.
    These are found with map-side minimums and written first: Spark splits the edges of a node that is linked
    to a large share of the graph only where both sides of a join come straight from a shuffle. Every round is
    written to the shared checkpoint folder and the round before it removed.
    """
    spark = edges.sparkSession
    root = work_dir(spark, "components")
    pairs = edges.where("src <> dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    pairs.distinct().write.parquet(f"{root}/0")
    before, n = None, 0
    while True:
        current = spark.read.schema(pairs.schema).parquet(f"{root}/{n}")
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return current.select(F.col("u").alias("id"), F.col("v").alias("label")).unionByName(
                current.select(F.col("v").alias("id"), F.col("v").alias("label")).distinct())
        round_root = f"{root}/steps-{n}"
        linked = _written(_large_star(current, f"{round_root}/least"), f"{round_root}/large")
        _small_star(linked, f"{round_root}/next").write.parquet(f"{root}/{n + 1}")
        remove_own(spark, round_root)
        if n:
            remove_own(spark, f"{root}/{n}")
        before, n = state, n + 1


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _large_star(edges: DataFrame, path: str) -> DataFrame:
    """Link every larger neighbour of a node to the least of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy(F.col("u").alias("c")).agg(F.min("v").alias("_n")).select("c", F.least("c", "_n").alias("m"))
    # The edge (u, v), u > v, seen from its smaller end v.
    return edges.join(_written(least, path), F.col("v") == F.col("c")).select("u", F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame, path: str) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = _written(edges.groupBy(F.col("u").alias("c")).agg(F.min("v").alias("m")), path)
    moved = edges.join(least, F.col("u") == F.col("c")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.where("u <> v").unionByName(least.select(F.col("c").alias("u"), F.col("m").alias("v"))).distinct()
