"""Near-duplicate detection for embeddings: vectors that pass the same spherical-cap filter are compared exactly.

The filters come from a random product code (Becker, Ducas, Gama and Laarhoven 2016). A filter's direction concatenates
one random unit codeword per block of coordinates, so a few hundred codewords represent millions of filters, and
the directions near a vector can be enumerated without an exhaustive search.

Real embeddings tend to share a direction, which would skew the filter buckets. Each vector is therefore centred on a
point near its label's mean (``viewpoint``) before filters are assigned. Cosine similarity uses the original vectors.

No pairs are emitted. A pair is counted in the lowest filter that both vectors pass, and each task returns counts
and a spanning forest. Three optimisations limit the cost and skew of large duplicate groups:

- identical vectors are deduplicated into one weighted *class*;
- a dense cluster within half the threshold angle of its centroid is a *clique*, whose pairs need no comparison;
- an oversized bucket is split into blocks, and each pair of blocks is a *tile* processed by one task.
"""

import math
from collections.abc import Iterator
from functools import cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.core.lookups import broadcast_if_small
from tidegauge.core.workspace import ensure_checkpoint_dir
from tidegauge.llm.batches import (
    Batches,
    flatten_lists,
    list_lengths,
    list_array,
    map_group_batches,
    map_partitions,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    slices,
)
from tidegauge.llm.groups import connected_components, join_salted, to_star_edges

_ROWS_PER_FILTER = 64
_DECODE_BATCH_SIZE = 256
_MAX_WORDS = 16384
# The fixed cap height lets a random vector pass about this many filters.
_CAPS_PER_VECTOR = 2
# Keep the centre away from the surface of the unit sphere, since a vector very close to it would pass most filters.
_MAX_CENTRE_NORM = 0.75


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings of each label that are linked by a cosine similarity of at least 0.98."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return embedding_components(embeddings, threshold=0.98)


def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.98,
    margin: float = 2.0,
    block_rows: int = 768,
    seed: int = 42,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Return the id column, ``n_links``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Vectors with the same label and dimension are linked if their cosine similarity, in double precision, is at least
    ``threshold``. ``margin`` is the minimum depth of a vector's caps, in units of the distance between two
    vectors at the threshold. The default gives over 99.9% recall for such pairs, or 99% where the vectors lie in a
    narrow cone, and higher recall for closer pairs.

    Rows with a null label are never linked, nor are vectors that are null, empty or zero, or contain a null or
    non-finite value. Duplicate rows each produce an output row and are linked like any other duplicates; rows that
    share an id may merge their components. A row with a null id is never linked, has no component and is kept.
    Other columns are ignored. Empty input produces empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    ensure_checkpoint_dir(vectors.sparkSession)
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & F.exists("vector", lambda x: x != 0)
    )
    hash_high = F.xxhash64("label", "vector")
    hash_low = F.xxhash64(F.lit(1), "vector", "label")
    keyed_df = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).alias("vector"),
        (F.col(label_column) if label_column else F.lit(0)).alias("label"),
    ).withColumn(
        "class_key",
        F.when(is_valid, F.struct(hash_high.alias("high"), hash_low.alias("low"))),
    )
    classes = (
        keyed_df.where(F.col("class_key").isNotNull())
        .groupBy(
            "class_key", "vector", F.xxhash64("label", F.size("vector")).alias("scope")
        )
        .agg(F.min("id").alias("node"), F.count("*").alias("weight"))
    )

    max_label_rows = (
        keyed_df.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    )
    depth = margin * math.sqrt(2 - 2 * threshold)
    classes = _assign_filters(
        classes, math.ceil(max_label_rows / _ROWS_PER_FILTER), depth, seed
    ).checkpoint()
    classes = _assign_cliques(classes, threshold, block_rows)
    matches = _verify_candidates(
        _build_tiles(classes, block_rows), threshold
    ).checkpoint()

    components = connected_components(
        matches.select("node", "lower").union(classes.select("node", "clique_node"))
    )
    link_counts = matches.groupBy("class_key").agg(F.sum("linked").alias("linked"))
    n_links = F.coalesce("clique_weight", "weight") - 1 + F.coalesce("linked", F.lit(0))
    class_results = (
        classes.join(link_counts, "class_key", "left")
        .join(components, "node", "left")
        .select(
            "class_key",
            n_links.alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    return join_salted(
        keyed_df.select("id", "class_key"), class_results, ["class_key"], "id"
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
    )


def _assign_filters(
    classes: DataFrame, filter_count: int, depth: float, seed: int
) -> DataFrame:
    """Append the ``filters`` that each vector passes, and ``home``, the bucket key of its nearest direction."""

    def decode_batches(batches: Batches) -> Iterator[dict]:
        get_code = cache(
            lambda dimensions, multiplier: ProductCode(
                dimensions, multiplier * filter_count, seed
            )
        )
        for batch in _split_batches_by_shape(batches):
            vectors = _unit_vectors(batch)
            code = get_code(vectors.shape[1], batch["zoom"][0].as_py())
            rows, filters = code.decode_from(
                flatten_lists(batch["viewpoint"]).reshape(vectors.shape), vectors, depth
            )
            best_codewords = code.block_scores(vectors).argmax(axis=2)
            yield dict(zip(batch.column_names, batch.columns)) | {
                "filters": list_array(
                    filters, np.searchsorted(rows, np.arange(len(vectors) + 1))
                ),
                "home": np.ravel_multi_index(
                    best_codewords, [code.words.shape[1]] * len(best_codewords)
                ),
            }

    with_centres = classes.join(
        broadcast_if_small(compute_scope_centres(classes)), "scope"
    )
    decoded = map_partitions(
        with_centres,
        decode_batches,
        f"{classes.schema.toNullable().toDDL()}, filters array<long>, home long",
    )
    return decoded.withColumn("home", F.xxhash64("scope", "home"))


def compute_scope_centres(classes: DataFrame) -> DataFrame:
    """Return each ``scope``'s centre (``viewpoint``) and a filter-count multiplier (``zoom``) to offset deeper caps."""

    def compute_partial_sums(batches: Batches) -> Iterator[dict]:
        for batch in _split_batches_by_shape(batches):
            scopes, scope_indices, counts = np.unique(
                batch["scope"], return_inverse=True, return_counts=True
            )
            sums = (scope_indices == np.arange(len(scopes))[:, None]) @ _unit_vectors(
                batch
            )
            yield {"scope": scopes, "count": counts, "sums": list(sums)}

    vectors = classes.select("scope", "vector", F.lit(1).alias("zoom"))
    norm = F.sqrt(F.sum(F.col("mean") * F.col("mean")))
    clipped_norm = F.least(norm, F.lit(_MAX_CENTRE_NORM))
    return (
        map_partitions(
            vectors, compute_partial_sums, "scope long, count long, sums array<double>"
        )
        .select("scope", "count", F.posexplode("sums").alias("axis", "sum"))
        .groupBy("scope", "axis")
        .agg(F.round(F.sum("sum") / F.sum("count"), 4).alias("mean"))
        .groupBy("scope")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"].alias(
                "means"
            ),
            F.coalesce(F.try_divide(clipped_norm, norm), F.lit(0.0)).alias("share"),
            F.pow(
                F.round(
                    1 / (1 - 2 * clipped_norm * norm + clipped_norm * clipped_norm)
                ),
                2,
            )
            .cast("int")
            .alias("zoom"),
        )
        .select(
            "scope",
            "zoom",
            F.transform("means", lambda mean: mean * F.col("share")).alias("viewpoint"),
        )
    )


def _assign_cliques(classes: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Append ``clique`` with its total ``clique_weight`` and lowest ``clique_node``; null outside of cliques."""
    hot_keys = broadcast_if_small(
        classes.groupBy("home")
        .count()
        .where(F.col("count") > block_rows)
        .select("home")
    )
    if hot_keys.isEmpty():
        return classes.withColumns(
            dict.fromkeys(
                ("clique", "clique_weight", "clique_node"), F.lit(None).cast("long")
            )
        )

    def dot(left: str, right: str) -> Column:
        products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    centroids = (
        classes.join(hot_keys, "home", "semi")
        .withColumn("norm", F.sqrt(dot("vector", "vector")))
        .select("home", "norm", F.posexplode("vector").alias("axis", "coordinate"))
        .groupBy("home", "axis")
        .agg(F.sum(F.try_divide("coordinate", "norm")).alias("total"))
        .groupBy("home")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "total")))["total"].alias(
                "centre"
            )
        )
    )
    cosine = F.try_divide(
        dot("vector", "centre"),
        F.sqrt(dot("vector", "vector") * dot("centre", "centre")),
    )
    is_near_centroid = (
        F.nanvl(cosine, F.lit(0.0)) > math.cos(math.acos(threshold) / 2) + 1e-9
    )
    classes = (
        classes.join(broadcast_if_small(centroids), "home", "left")
        .withColumn("clique", F.when(is_near_centroid, F.col("home")))
        .drop("centre")
        .checkpoint()
    )
    cliques = (
        classes.where(F.col("clique").isNotNull())
        .groupBy("home", "clique")
        .agg(F.sum("weight").alias("clique_weight"), F.min("node").alias("clique_node"))
    )
    # Include ``home`` in the join key so that the many null cliques don't cause skew if this join is shuffled.
    return classes.join(broadcast_if_small(cliques), ["home", "clique"], "left")


def _build_tiles(classes: DataFrame, block_rows: int) -> DataFrame:
    """Return one row per class, filter and tile.

    A bucket's largest clique occupies its last blocks, which are never compared with each other.
    """
    passthrough_columns = ["class_key", "node", "weight", "clique", "vector"]
    bucketed = classes.withColumn("passed", F.explode("filters")).select(
        *passthrough_columns,
        F.xxhash64("scope", "passed").alias("bucket"),
        F.filter("filters", lambda filter_id: filter_id < F.col("passed")).alias(
            "lower_filters"
        ),
    )
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("count", "clique"))
    )
    clique_rows = F.coalesce("top.count", F.lit(0))
    oversized_buckets = (
        bucketed.groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(F.sum("count").alias("size"), largest_clique.alias("top"))
        .where(F.col("size") > block_rows)
        .select(
            "bucket",
            F.col("top.clique").alias("top_clique"),
            F.ceil(clique_rows / block_rows).alias("clique_blocks"),
            F.ceil((F.col("size") - clique_rows) / block_rows).alias("loose_blocks"),
        )
    )

    regular_blocks = F.col("loose_blocks")
    clique_blocks = F.col("clique_blocks")
    regular_block = F.pmod("class_key.low", regular_blocks)
    clique_block = regular_blocks + F.pmod("class_key.low", clique_blocks)
    block = F.col("block")
    paired_block = F.col("partner")
    return (
        bucketed.join(broadcast_if_small(oversized_buckets), "bucket", "left")
        .fillna({"loose_blocks": 1, "clique_blocks": 0})
        .withColumn(
            "block",
            F.when(F.col("clique") == F.col("top_clique"), clique_block).otherwise(
                regular_block
            ),
        )
        .withColumn(
            "partners",
            regular_blocks + F.when(block < regular_blocks, clique_blocks).otherwise(0),
        )
        .where(F.col("partners") > 0)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .select(
            *passthrough_columns,
            "lower_filters",
            "bucket",
            (
                F.shiftleft(F.least(block, paired_block), 32)
                + F.greatest(block, paired_block)
            ).alias("tile"),
            (block <= paired_block).alias("is_left"),
            (block >= paired_block).alias("is_right"),
        )
    )


def _verify_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return, per tile and matched class, its matches' total weight (``linked``) and a connected ``lower`` node."""

    def verify_tiles(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[dict]:
        for tile in slices(batch, offsets):
            if len(tile) > 1 and len(
                (endpoints := _find_similar_pairs(tile, threshold))[0]
            ):
                nodes, weights = tile["node"].to_numpy(), tile["weight"].to_numpy()
                link_counts = np.bincount(
                    np.concatenate(endpoints),
                    weights[np.concatenate(endpoints[::-1])],
                    len(tile),
                )
                indices = np.flatnonzero(link_counts)
                star_edges = to_star_edges(nodes[endpoints[0]], nodes[endpoints[1]])
                root_by_node = dict(
                    zip(star_edges["node"].tolist(), star_edges["lower"].tolist())
                )
                yield {
                    "class_key": tile["class_key"].take(indices),
                    "linked": link_counts[indices].astype(np.int64),
                    "node": nodes[indices],
                    "lower": [
                        root_by_node.get(node) for node in nodes[indices].tolist()
                    ],
                }

    schema = (
        "class_key struct<high: long, low: long>, linked long, node long, lower long"
    )
    return map_group_batches(tiles, ["bucket", "tile"], verify_tiles, schema)


def _find_similar_pairs(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices of similar pairs, excluding pairs that share a lower filter or a clique."""
    unit_vectors = _unit_vectors(tile)
    left, right = (
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("is_left", "is_right")
    )
    is_match = unit_vectors[left] @ unit_vectors[right].T >= threshold
    if np.array_equal(left, right):
        is_match = np.triu(is_match, 1)
    rows = is_match.any(axis=1)
    columns = is_match.any(axis=0)
    left = left[rows]
    right = right[columns]
    is_match = is_match[rows][:, columns]
    if not is_match.size:
        return left, right

    filters, filter_indices = np.unique(
        flatten_lists(tile["lower_filters"]), return_inverse=True
    )
    membership = np.zeros((len(tile), len(filters)), np.float32)
    membership[
        offsets_to_parent_indices(
            lengths_to_offsets(list_lengths(tile["lower_filters"]))
        ),
        filter_indices,
    ] = 1
    is_match &= membership[left] @ membership[right].T == 0

    cliques = tile["clique"].fill_null(0).to_numpy()
    in_clique = tile["clique"].is_valid().to_numpy(zero_copy_only=False)
    is_match &= ~((cliques[left, None] == cliques[right]) & in_clique[left, None])
    rows, columns = np.nonzero(is_match)
    return left[rows], right[columns]


def _split_batches_by_shape(batches: Batches) -> Batches:
    """Yield small batches whose vectors share the same dimension and ``zoom``."""
    for batch in batches:
        shapes = np.column_stack([list_lengths(batch["vector"]), batch["zoom"]])
        for shape in np.unique(shapes, axis=0):
            indices = np.flatnonzero((shapes == shape).all(axis=1))
            yield from map(
                batch.take,
                np.array_split(indices, math.ceil(len(indices) / _DECODE_BATCH_SIZE)),
            )


def _unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    matrix = flatten_lists(batch["vector"]).astype(np.float64).reshape(len(batch), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class ProductCode:
    """A random product code with at least ``filters`` directions in ``dimensions``, deterministic for a given seed."""

    def __init__(self, dimensions: int, filters: int, seed: int):
        block_count = max(math.ceil(math.log(filters, _MAX_WORDS)), 2)
        codeword_count = max(math.ceil(filters ** (1 / block_count)), 3)
        width = math.ceil(dimensions / block_count)
        rng = np.random.default_rng([seed, dimensions])
        codewords = rng.standard_normal((block_count, codeword_count, width))
        self.words = (
            codewords
            / np.linalg.norm(codewords, axis=2, keepdims=True)
            / math.sqrt(block_count)
        )
        self.coordinates = rng.permutation(block_count * width).reshape(
            block_count, width
        )
        self.spread = 1 / math.sqrt(block_count * width)
        self.height = (
            -NormalDist().inv_cdf(_CAPS_PER_VECTOR / codeword_count**block_count)
            * self.spread
        )

    def block_scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return the partial inner products of unit vectors with codewords, indexed by block, vector and codeword."""
        padded = np.pad(
            vectors, ((0, 0), (0, self.coordinates.size - vectors.shape[1]))
        )
        return np.stack(
            [
                padded[:, indices] @ codewords.T
                for indices, codewords in zip(self.coordinates, self.words)
            ]
        )

    def decode_from(
        self, centre: np.ndarray, vectors: np.ndarray, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Subtract ``centre`` from the unit vectors, then renormalise and ``decode`` them.

        This widens the angles between vectors near the centre, so their margin is increased. It grows sublinearly
        because a vector with deeper caps also has more of them, and one shared cap is enough.
        """
        distances = np.linalg.norm(vectors - centre, axis=1)
        return self.decode(
            (vectors - centre) / distances[:, None],
            margin / np.sqrt(np.minimum(distances, 1)),
        )

    def decode(
        self, vectors: np.ndarray, margin: float | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and filter ids where a unit vector's score reaches its cap height, sorted by row.

        A vector's cap height is lowered until it is at least ``margin`` standard deviations below its best
        score. Otherwise a vector at the boundary of its only cap would miss its neighbours.
        """
        scores = self.block_scores(vectors)
        max_scores = scores.max(axis=2)
        slack = np.maximum(max_scores.sum(axis=0) - self.height, margin * self.spread)
        rows = np.arange(len(vectors))
        filters = np.zeros(len(vectors), np.int64)
        remaining = slack
        for losses in max_scores[:, :, None] - scores:
            # Prune prefixes that cannot reach the cap height even with the maximum score in every later block.
            candidate_rows, codewords = np.nonzero(losses <= slack[:, None])
            counts = np.bincount(candidate_rows, minlength=len(vectors))[rows]
            next_codewords = codewords[
                ranges(np.searchsorted(candidate_rows, rows), counts)
            ]
            rows = np.repeat(rows, counts)
            filters = np.repeat(filters, counts) * losses.shape[1] + next_codewords
            remaining = np.repeat(remaining, counts) - losses[rows, next_codewords]
            rows = rows[remaining >= 0]
            filters = filters[remaining >= 0]
            remaining = remaining[remaining >= 0]
        return rows, filters
