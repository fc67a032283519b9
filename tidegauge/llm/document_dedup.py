"""Document-level exact and near-duplicate detection and removal.

Exact deduplication uses only built-in functions. A first pass normalises and hashes every text. Only rows
that share a hash are re-read and grouped by their bytes. Map-side partial aggregation merges duplicates, so even
a heavily skewed group shuffles only one text per task.

Near-duplicate detection uses SimHash fingerprints (Charikar 2002) indexed in BK-trees (Burkhard and Keller 1973).
Fingerprints within Hamming distance ``r`` match on at least one of ``r + 1`` bands, so each band value selects a
candidate bucket. Buckets are hashed into groups (the ``grove`` column). Each group is one shard with one tree, unless
it is oversized and gets split into shards of bounded size. Trees are broadcast to the shards that query them, or
shuffled if too large. A search follows only edges within the radius, so it visits a small part of each tree.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tidegauge.core.lookups import broadcast_if_small
from tidegauge.core.tasks import serialise_arrays, deserialise_arrays
from tidegauge.core.workspace import checkpoint_with_metrics, ensure_checkpoint_dir
from tidegauge.llm.batches import (
    Batches,
    map_group_batches,
    map_partitions,
    map_texts,
    offsets_to_parent_indices,
    ranges,
    slices,
)
from tidegauge.llm.groups import (
    EDGE_SCHEMA,
    connected_components,
    join_salted,
    deduplicate_by_id,
    to_star_edges,
)
from tidegauge.session import max_group_rows

# DuckDB SQL equivalent of ``exact_dedup``.
EXACT_DEDUP_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY text)
"""

# Matches whitespace runs except a single space, which needs no replacement. Java's whitespace class is ASCII-only.
_IRREGULAR_SPACE = r"\s(?:\s+|(?<! ))"
_SHINGLES_PER_BATCH = 60_000
_SEARCH_STEPS_PER_BATCH = 32
_VISITS_PER_BATCH = 1 << 16
_NUM_HAMMING_DISTANCES = 65
_FOREST_ROWS = 1024


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalisation."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return ExactDedup().mark(documents.select("doc_id", "text"))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using SimHash over 3-word shingles and a maximum Hamming distance of 2."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    components_df = simhash_components(documents, shingle_words=3, max_distance=2)
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def single_spaced(text: Column) -> Column:
    """Collapse each run of whitespace into a single space. This is the default normalisation."""
    return F.regexp_replace(text, _IRREGULAR_SPACE, " ")


@dataclass(frozen=True)
class ExactDedup:
    """Deduplicate texts of any length by comparing their bytes after ``normalise``, not just their hashes.

    The content hash is the first ``hash_bytes`` bytes of a text's SHA-256. Null texts are treated as empty, and
    null IDs sort last. Other column names are unrestricted. Empty input produces empty output.
    """

    id_column: str = "doc_id"
    text_column: str = "text"
    normalise: Callable[[Column], Column] = single_spaced
    hash_bytes: int = 16

    def mark(self, documents: DataFrame) -> DataFrame:
        """Annotate each row with its duplicate group and replace the text column with ``text_sha256``.

        ``keep_id`` is the group's smallest ID, ``group_size`` is its row count, and ``kept`` flags rows with
        that ID, so identical rows get identical results. Input columns with these names are overwritten.
        """
        ensure_checkpoint_dir(documents.sparkSession)
        keyed_df = self._keyed(
            documents.drop("keep_id", "group_size", "kept", "text_sha256")
        )
        keyed_df = keyed_df.withColumn("row", F.col("row").dropFields(self.text_column))
        hashed_df = self._hashed(keyed_df).drop("text").checkpoint()
        candidates_df = self._hashed(
            keyed_df.join(_find_duplicate_hash_keys(hashed_df), "key", "semi")
        )

        has_collision = F.count("*").over(Window.partitionBy("hash")) > 1
        groups_df = (
            candidates_df.groupBy("hash", "text")
            .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
            .withColumn("text", F.when(has_collision, F.col("text")))
        )
        groups_df, metrics = checkpoint_with_metrics(
            groups_df, collisions=F.count("text")
        )

        # A collision-free hash identifies one text, so its rows can join to their group on the hash alone.
        marked_df = join_salted(
            hashed_df, groups_df.where(F.col("text").isNull()), ["hash"], "key"
        )
        if metrics["collisions"]:
            collisions_df = groups_df.where(F.col("text").isNotNull())
            colliding_hashes_df = broadcast_if_small(
                collisions_df.select("hash").distinct()
            )
            resolved_df = join_salted(
                candidates_df.join(colliding_hashes_df, "hash", "semi"),
                collisions_df,
                ["hash", "text"],
                "key",
            )
            marked_df = marked_df.join(colliding_hashes_df, "hash", "anti").unionByName(
                resolved_df
            )

        keep_id = F.coalesce("keep_id", "id")
        return marked_df.select(
            "row.*",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.col("id").eqNullSafe(keep_id).alias("kept"),
            "text_sha256",
        )

    def drop_copies(self, documents: DataFrame) -> DataFrame:
        """Keep one row with the smallest ID per duplicate group, even if rows repeat. Columns are unchanged."""
        ensure_checkpoint_dir(documents.sparkSession)
        keyed_df = self._keyed(documents)
        candidate_keys_df = _find_duplicate_hash_keys(
            self._hashed(keyed_df).select("key", "hash").checkpoint()
        )
        deduplicated_df = (
            self._hashed(keyed_df.join(candidate_keys_df, "key", "semi"))
            .groupBy("hash", "text")
            .agg(
                F.min_by("row", F.struct(F.col("id").isNull(), "id", "key")).alias(
                    "row"
                )
            )
        )
        return (
            keyed_df.join(candidate_keys_df, "key", "anti")
            .select("row.*")
            .union(deduplicated_df.select("row.*"))
        )

    def _keyed(self, documents: DataFrame) -> DataFrame:
        """Add a join ``key`` to look up rows without normalising them. A collision only costs an extra comparison."""
        df = documents.select(
            F.col(self.id_column).cast("long").alias("id"),
            F.coalesce(self.text_column, F.lit("")).alias("text"),
            F.struct("*").alias("row"),
        )
        return df.withColumn("key", F.xxhash64("id", "text"))

    def _hashed(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("text", self.normalise(F.col("text")))
            .withColumn("text_sha256", F.sha2("text", 256))
            .withColumn(
                "hash", F.unhex(F.substring("text_sha256", 1, 2 * self.hash_bytes))
            )
        )


def _find_duplicate_hash_keys(hashed_df: DataFrame) -> DataFrame:
    """Return the keys of rows whose hash occurs more than once."""
    counts_df = join_salted(
        hashed_df.select("key", "hash"),
        hashed_df.groupBy("hash").count(),
        ["hash"],
        "key",
    )
    return broadcast_if_small(
        counts_df.where(F.col("count") > 1).select("key").distinct()
    )


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the lowercased shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for hashes in batched(
        map(xxh64_digest, shingles, repeat(seed)), _SHINGLES_PER_BATCH
    ):
        bit_counts += (
            np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
        shingle_count += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), signed=True
    )


def simhash_components(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ID, ``fingerprint`` and ``component_id`` (the smallest ID in its connected component).

    Fingerprints within Hamming distance ``max_distance`` are connected. Texts are never truncated.
    A text shorter than a shingle counts as one shingle. Null or blank texts have fingerprint zero and are
    matched like any other. Duplicate rows are preserved, and rows that share an ID may merge their
    components. A row with a null ID only inherits the component of an identical fingerprint, or else gets null.
    Other columns are ignored. Empty input produces empty output.
    """

    def compute_fingerprints(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        return {
            "id": batch["id"],
            "fingerprint": [fingerprint(text, shingle_words, seed) for text in texts],
        }

    ensure_checkpoint_dir(documents.sparkSession)
    texts_df = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )
    fingerprints_df = map_texts(
        texts_df, compute_fingerprints, "id long, fingerprint long"
    ).checkpoint()
    return fingerprint_components(fingerprints_df, max_distance).withColumnRenamed(
        "id", id_column
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row with the smallest ID per component, plus rows with a null ID. Columns are unchanged."""
    documents = deduplicate_by_id(documents, id_column, text_column)
    components_df = simhash_components(
        documents,
        shingle_words,
        max_distance,
        id_column=id_column,
        text_column=text_column,
    )
    duplicate_ids_df = broadcast_if_small(
        components_df.where(F.col(id_column) != F.col("component_id")).select(id_column)
    )
    return documents.join(
        duplicate_ids_df, documents[id_column] == duplicate_ids_df[id_column], "anti"
    )


def fingerprint_components(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component_id`` to rows of ``id`` and ``fingerprint``, searching for each distinct fingerprint once."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    ensure_checkpoint_dir(fingerprints_df.sparkSession)
    distinct_df, metrics = checkpoint_with_metrics(
        fingerprints_df.where(F.col("id").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("id").alias("node")),
        count=F.count("*"),
    )
    trees_df = build_shard_trees(distinct_df, metrics["count"], max_distance)
    components_df = connected_components(search_trees(trees_df, max_distance))
    lookup_df = distinct_df.join(components_df, "node", "left")
    lookup_df = lookup_df.select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return join_salted(fingerprints_df, lookup_df, ["fingerprint"], "id").select(
        "id", "fingerprint", "component_id"
    )


def build_shard_trees(distinct_df: DataFrame, count: int, radius: int) -> DataFrame:
    """Build a serialised ``tree`` per ``grove`` and ``shard`` from ``count`` rows of ``fingerprint`` and ``node``."""
    rows_per_shard = max_group_rows(distinct_df.sparkSession)
    group_count = max(
        math.ceil(count * (radius + 1) / min(_FOREST_ROWS, rows_per_shard)), 1
    )
    band_masks = [
        sum(1 << bit for bit in range(band, 64, radius + 1))
        for band in range(radius + 1)
    ]
    signed_masks = np.array(band_masks, np.uint64).view(np.int64).tolist()
    buckets = (
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in signed_masks
    )
    group_ids = F.array_distinct(
        F.array(*(F.pmod(bucket, F.lit(group_count)) for bucket in buckets))
    )
    members_df = distinct_df.withColumn("grove", F.explode(group_ids))
    shard_counts_df = members_df.groupBy("grove").agg(
        F.ceil(F.count("*") / rows_per_shard).alias("shards")
    )

    def build_trees(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[dict]:
        for shard in slices(batch, offsets):
            forest = Forest.build(
                shard["fingerprint"].to_numpy(), np.array([0, len(shard)])
            )
            tree = serialise_arrays(
                forest._asdict() | {"nodes": shard["node"].to_numpy()}
            )
            yield {
                "grove": shard["grove"][:1],
                "shard": shard["shard"][:1],
                "tree": [tree],
            }

    sharded_df = members_df.join(
        broadcast_if_small(shard_counts_df.where(F.col("shards") > 1)), "grove", "left"
    )
    sharded_df = sharded_df.withColumn(
        "shard", F.pmod(F.xxhash64("fingerprint"), F.coalesce("shards", F.lit(1)))
    ).drop("shards")
    return map_group_batches(
        sharded_df,
        ["grove", "shard"],
        build_trees,
        "grove long, shard long, tree binary",
    ).checkpoint()


def search_trees(trees_df: DataFrame, radius: int) -> DataFrame:
    """Return enough edges to connect all fingerprints within ``radius``. Each shard queries its own and earlier trees."""

    def search_partition(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for pair in batch.to_pylist():
                query_tree = deserialise_arrays(pair["asking"])
                target_tree = deserialise_arrays(pair["tree"])
                nodes = target_tree.pop("nodes")
                roots = np.zeros_like(query_tree["nodes"])
                yield _matches_to_edges(
                    Forest(**target_tree).search(
                        query_tree["fingerprints"], roots, radius
                    ),
                    query_tree["nodes"],
                    nodes,
                )

    queries_df = trees_df.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), "shard"))
    ).withColumnRenamed("tree", "asking")
    pairs_df = queries_df.join(broadcast_if_small(trees_df), ["grove", "shard"])
    return map_partitions(
        pairs_df.select("asking", "tree"), search_partition, EDGE_SCHEMA
    )


def _matches_to_edges(
    matches: Iterator[tuple[np.ndarray, np.ndarray]],
    query_nodes: np.ndarray,
    nodes: np.ndarray,
) -> dict:
    """Reduce matches to star edges incrementally to avoid materialising all pairs of a dense cluster."""
    star_edges = to_star_edges(query_nodes[:0], nodes[:0])
    for match_batch in batched(matches, _SEARCH_STEPS_PER_BATCH):
        query_indices, match_indices = map(np.concatenate, zip(*match_batch))
        star_edges = to_star_edges(
            np.append(star_edges["node"], query_nodes[query_indices]),
            np.append(star_edges["lower"], nodes[match_indices]),
        )
    return star_edges


class Forest(NamedTuple):
    """A forest of BK-trees, built and searched one level at a time.

    Node ``n`` stores ``fingerprints[n]``. The edge to its child at distance ``d`` is encoded as ``n * 65 + d``.
    """

    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, offsets: np.ndarray) -> "Forest":
        """Build one tree per slice of fingerprints between consecutive offsets, rooted at its first fingerprint."""
        pending = np.delete(np.arange(len(fingerprints)), offsets[:-1])
        parents = offsets[offsets_to_parent_indices(offsets)][pending]
        edge_to = np.full(len(fingerprints), -1)
        while len(pending):
            edges = parents * _NUM_HAMMING_DISTANCES + hamming(
                fingerprints[pending], fingerprints[parents]
            )
            _, first_indices, inverse = np.unique(
                edges, return_index=True, return_inverse=True
            )
            edge_to[pending[first_indices]] = edges[first_indices]
            pending, parents = np.delete(pending, first_indices), np.delete(
                pending[first_indices][inverse], first_indices
            )
        children = np.argsort(edge_to)[len(offsets) - 1 :]
        return cls(fingerprints, edge_to[children], children)

    def search(
        self, queries: np.ndarray, roots: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search from each query's root, yielding query indices and the nodes within Hamming distance ``radius``."""
        stack = [(np.arange(len(queries)), roots)]
        while stack:
            query_indices, nodes = stack.pop()
            if len(query_indices) > _VISITS_PER_BATCH:
                stack.extend(
                    zip(np.array_split(query_indices, 2), np.array_split(nodes, 2))
                )
                continue
            distances = hamming(queries[query_indices], self.fingerprints[nodes])
            yield query_indices[distances <= radius], nodes[distances <= radius]

            # By the triangle inequality, only edges within the radius of this distance can lead to a match.
            min_distances = np.maximum(distances - radius, 0)
            max_distances = np.minimum(distances + radius, _NUM_HAMMING_DISTANCES - 1)
            starts = np.searchsorted(
                self.edges, nodes * _NUM_HAMMING_DISTANCES + min_distances
            )
            counts = (
                np.searchsorted(
                    self.edges, nodes * _NUM_HAMMING_DISTANCES + max_distances, "right"
                )
                - starts
            )
            if counts.any():
                stack.append(
                    (
                        np.repeat(query_indices, counts),
                        self.children[ranges(starts, counts)],
                    )
                )


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between 64-bit values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
