"""Skew-tolerant joins, deduplication and connected components for groups that may be too large for one task.

Connected components use task-local contraction followed by large-star/small-star rounds (Kiveris et al. 2014).
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.core.lookups import broadcast_if_small
from tidegauge.core.workspace import checkpoint_with_metrics
from tidegauge.llm.batches import map_group_batches
from tidegauge.session import max_group_rows

EDGE_SCHEMA = "node long, lower long"


def join_salted(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting the join key with a hash of the column ``salt_by``.

    A row of ``lookup_df`` is replicated only for the salts that occur with its key, so rare keys stay cheap.
    """
    salt_count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(salt_count)))
    salted_lookup_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], "left").drop("_salt")


def deduplicate_by_id(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Keep one row per id, choosing the text that sorts first. Only duplicates are shuffled; null ids are all kept."""
    rows = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(text_column, F.lit("")).alias("text"),
        F.struct("*").alias("row"),
    )
    id_counts = rows.where(F.col("id").isNotNull()).groupBy("id").count()
    duplicate_ids = broadcast_if_small(id_counts.where(F.col("count") > 1).select("id"))
    if duplicate_ids.isEmpty():
        return documents
    deduplicated = (
        rows.join(duplicate_ids, "id", "semi")
        .groupBy("id")
        .agg(F.min_by("row", "text").alias("row"))
    )
    return (
        rows.join(duplicate_ids, "id", "anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from ``node`` to a ``lower`` node, return each ``node`` and its ``component`` id.

    The component id is its smallest node, which gets no row of its own. Neither a component nor a single node's
    edges need to fit in one task.
    """
    edges = edges.where(F.col("node") > F.col("lower")).select("node", "lower")
    edges, metrics = checkpoint_with_metrics(edges, count=F.count("*"))
    shard_count = max(
        math.ceil(metrics["count"] / max_group_rows(edges.sparkSession)), 1
    )

    def contract_edges(batch: pa.RecordBatch, _: np.ndarray) -> list[dict]:
        return [to_star_edges(batch["node"].to_numpy(), batch["lower"].to_numpy())]

    sharded_edges = edges.withColumn(
        "share", F.pmod(F.xxhash64("node"), F.lit(shard_count))
    )
    edges = map_group_batches(
        sharded_edges, ["share"], contract_edges, EDGE_SCHEMA
    ).checkpoint()
    while shard_count > 1 and not _is_star_forest(edges):
        edges = _small_stars(_large_stars(edges).checkpoint()).checkpoint()
    return edges.withColumnRenamed("lower", "component")


def to_star_edges(left: np.ndarray, right: np.ndarray) -> dict:
    """Contract task-local edges into one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return {"node": nodes[is_non_root], "lower": nodes[roots[is_non_root]]}


def _large_stars(edges: DataFrame) -> DataFrame:
    """Run a large-star step: connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("lower").alias("lowest"))
        .withColumnRenamed("node", "lower")
    )
    joined = join_salted(edges, min_neighbours, ["lower"], "node")
    return joined.select(
        "node", F.coalesce("lowest", "lower").alias("lower")
    ).distinct()


def _small_stars(edges: DataFrame) -> DataFrame:
    """Run a small-star step: connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower").alias("lowest"))
    joined = join_salted(edges, min_neighbours, ["node"], "lower")
    source_node = F.when(F.col("lower") == F.col("lowest"), F.col("node")).otherwise(
        F.col("lower")
    )
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("lower")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has exactly one edge."""
    upper_endpoints = edges.select(
        F.col("node").alias("member"), F.lit(True).alias("has_lower")
    )
    endpoints = upper_endpoints.union(edges.select("lower", F.lit(False)))
    degrees = endpoints.groupBy("member").agg(
        F.count("*").alias("degree"), F.bool_or("has_lower").alias("has_lower")
    )
    return degrees.where(F.col("has_lower") & (F.col("degree") > 1)).count() == 0
