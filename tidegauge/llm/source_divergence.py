"""Vocabulary divergence between sources of the same language, and the terms overrepresented in each source.

Terms are counted without splitting texts into strings. Each task finds the offset of every word in the Arrow buffer
for a slice of its shard, and sorts the offsets with multikey quicksort (Bentley and Sedgewick 1997). The sort is
stable, so equal words form runs in buffer order, and the source and document boundaries in a run give its counts.

Term probabilities are smoothed and stored as fixed-point integers scaled by 1e9. The distance between two sources
is their triangular discrimination: the sum of ``(p - q)^2 / (p + q)``. Floor division is the only rounding applied.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.core.lookups import broadcast_if_small
from tidegauge.core.tasks import safe_cogroup
from tidegauge.core.workspace import ensure_checkpoint_dir
from tidegauge.llm.batches import (
    Batches,
    binary_array,
    to_bytes_and_offsets,
    list_array,
    map_partitions,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
    split_text_batches,
)
from tidegauge.session import core_count

# DuckDB reference query for ``source_divergence``.
SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT row, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
), kept AS (
    SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT row) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, count(row)::HUGEINT AS count
    FROM sources JOIN kept USING (lang) LEFT JOIN words USING (lang, source, term) GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000 * (count + 2) // (sum(count) OVER own + 2 * count(*) OVER own) AS p,
        1 + 1000000000 * (sum(count) OVER (PARTITION BY lang, term) + 2)
            // (sum(count) OVER (PARTITION BY lang) + 2 * count(*) OVER own) AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
), items AS (
    SELECT one.lang, one.source, 'pair' AS part, other.source AS item, coalesce(value, 0) AS value
    FROM sources one JOIN sources other ON one.lang = other.lang AND one.source <> other.source
    LEFT JOIN (
        SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
        FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
    ) sums ON sums.lang = one.lang AND sums.source = one.source AND sums.item = other.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE count > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""

FIXED_POINT_SCALE = 1_000_000_000

# Lookup table for term bytes: lowercases ASCII letters, preserves non-ASCII bytes, and maps all other bytes to zero.
_TERM_BYTES = np.array(
    [
        byte if byte > 127 else bytes([byte]).isalpha() * (byte | 32)
        for byte in range(256)
    ],
    np.uint8,
)
_KEY_BYTES = 8
# Words with a common prefix of this many bytes fall back to a full comparison.
_MAX_KEY_DEPTH = 64
_TERM_COUNTS_SCHEMA = (
    "lang string, source string, term string, count long, documents long"
)
_SHARES_PER_TILE = 1 << 19


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and source, rank the other sources by distance and the ten most overrepresented terms."""
    return DivergenceAudit().report(spark.read.parquet(f"{data_dir}/documents.parquet"))


@dataclass(frozen=True)
class DivergenceAudit:
    """Compares sources on terms in at least ``min_documents`` documents of a language, with additive ``smoothing``.

    Null texts, languages and sources are treated as empty. Texts are never truncated, nor rows deduplicated. The id
    is only used to distribute a source across shards of about ``shard_bytes``. Other columns are ignored.
    """

    min_documents: int = 10
    smoothing: int = 2
    top_terms: int = 10
    shard_bytes: int = 8 << 20
    tile_sources: int = 256
    id_column: str = "doc_id"
    text_column: str = "text"
    language_column: str = "lang"
    source_column: str = "source"

    def report(self, documents: DataFrame) -> DataFrame:
        """Return ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, ranked by descending value.

        ``pair`` rows list every other source in the language, including those with no terms; distances are 0 if
        no term meets ``min_documents``. ``term`` rows list the ``top_terms`` terms most overrepresented in the
        source relative to its language. Ties are broken by item in byte order. Empty input produces empty output.
        """
        ensure_checkpoint_dir(documents.sparkSession)
        texts = documents.select(
            F.col(self.id_column).alias("id"),
            F.coalesce(F.col(self.language_column).cast("string"), F.lit("")).alias(
                "lang"
            ),
            F.coalesce(F.col(self.source_column).cast("string"), F.lit("")).alias(
                "source"
            ),
            F.coalesce(self.text_column, F.lit("")).alias("text"),
        )
        sizes = (
            texts.groupBy("lang", "source")
            .agg(F.sum(F.octet_length("text") + 32).alias("bytes"))
            .checkpoint()
        )
        counts = self._kept_counts(
            texts, sizes.agg(F.sum("bytes")).first()[0] or 0
        ).checkpoint()

        language_stats = counts.groupBy("lang").agg(
            F.count_if("is_first").alias("terms"), F.sum("count").alias("lang_total")
        )
        sources = (
            sizes.join(
                counts.groupBy("lang", "source").agg(F.sum("count").alias("total")),
                ["lang", "source"],
                "left",
            )
            .join(language_stats, "lang", "left")
            .fillna(0)
            .withColumn(
                "number",
                F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1,
            )
            .withColumn("sources", F.count("*").over(Window.partitionBy("lang")))
            .withColumn("panels", F.ceil(F.col("sources") / self.tile_sources))
            .withColumn(
                "bands",
                F.floor(
                    F.col("terms")
                    * F.col("sources")
                    / F.col("panels")
                    / _SHARES_PER_TILE
                )
                + 1,
            )
        )
        sources = broadcast_if_small(sources)
        term_probs = counts.join(sources, ["lang", "source"]).withColumn(
            "p", self._share(F.col("count"), "total")
        )

        rank_window = Window.partitionBy("lang", "source").orderBy(
            F.desc("value"), "item"
        )
        pairs, terms = (
            items.select(
                "lang", "source", F.lit(part).alias("part"), "item", "value"
            ).withColumn("rank", F.row_number().over(rank_window))
            for part, items in (
                ("pair", self._distances(term_probs, sources)),
                ("term", self._overused(term_probs)),
            )
        )
        return pairs.union(terms.where(F.col("rank") <= self.top_terms))

    def _kept_counts(self, texts: DataFrame, corpus_bytes: int) -> DataFrame:
        """Return the non-zero per-source ``count`` and the ``lang_count`` of each term that meets ``min_documents``.

        Range partitioning puts few sources in each shard, which keeps runs long, and splits up large sources.
        """
        num_shards = max(
            math.ceil(corpus_bytes / self.shard_bytes), core_count(texts.sparkSession)
        )
        sharded = texts.repartitionByRange(
            num_shards, "lang", "source", F.xxhash64("id", "text")
        ).drop("id")

        def count_partition_terms(batches: Batches) -> Iterator[dict]:
            return map(count_terms, split_text_batches(batches, self.shard_bytes))

        term_window = Window.partitionBy("term", "lang")
        return (
            map_partitions(sharded, count_partition_terms, _TERM_COUNTS_SCHEMA)
            .repartition(math.ceil(num_shards / 2), "term", "lang")
            .groupBy("term", "lang", "source")
            .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
            .withColumns(
                {
                    "documents": F.sum("documents").over(term_window),
                    "lang_count": F.sum("count").over(term_window),
                    "is_first": F.col("source") == F.min("source").over(term_window),
                }
            )
            .where(F.col("documents") >= self.min_documents)
            .drop("documents")
        )

    def _share(self, count: Column, total: str) -> Column:
        """Return the smoothed fixed-point probability. Decimals keep the product exact for counts of any size."""
        scaled = (count + self.smoothing).cast("decimal(20, 0)") * FIXED_POINT_SCALE
        return 1 + _int_div(
            scaled, F.greatest(F.col(total) + self.smoothing * F.col("terms"), F.lit(1))
        )

    def _overused(self, term_probs: DataFrame) -> DataFrame:
        p, q = F.col("p"), F.col("q")
        overrepresented = term_probs.withColumn(
            "q", self._share(F.col("lang_count"), "lang_total")
        ).where(p > q)
        return overrepresented.withColumns(
            {"item": F.col("term"), "value": _int_div((p - q) * (p - q), p + q)}
        )

    def _distances(self, term_probs: DataFrame, sources: DataFrame) -> DataFrame:
        """Compute pairwise source distances by summing over tiles.

        A *tile* covers one hash bucket of a language's terms (a band) and two groups of its sources (panels).
        Per-term probabilities are only shuffled for non-zero counts.
        """
        tile_keys = ["lang", "band", "low", "high"]
        panel = F.col("number") % F.col("panels")

        def assign_tiles(df: DataFrame, *columns: Column | str) -> DataFrame:
            paired = df.withColumn(
                "partner", F.explode(F.sequence(F.lit(0), F.col("panels") - 1))
            )
            tiles = paired.withColumns(
                {"low": F.least(panel, "partner"), "high": F.greatest(panel, "partner")}
            )
            return tiles.select(*tile_keys, "number", *columns)

        term_rows = assign_tiles(
            term_probs.withColumn("band", F.pmod(F.xxhash64("term"), F.col("bands"))),
            "term",
            "p",
        )
        source_rows = assign_tiles(
            sources.withColumn(
                "band", F.explode(F.sequence(F.lit(0), F.col("bands") - 1))
            ),
            "source",
            panel.alias("panel"),
            self._share(F.lit(0), "total").alias("p"),
            F.when(F.col("band") == 0, F.col("terms")).otherwise(0).alias("terms"),
        )
        schema = (
            "lang string, source string, sums array<struct<item: string, value: long>>"
        )
        partial_sums = safe_cogroup(term_rows, source_rows, tile_keys).applyInArrow(
            _tile_sums, schema
        )
        pairs = partial_sums.select("lang", "source", F.inline("sums")).where(
            F.col("item") != F.col("source")
        )
        return pairs.groupBy("lang", "source", "item").agg(
            F.sum("value").alias("value")
        )


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _tile_sums(counted: pa.Table, members: pa.Table) -> pa.Table:
    """Compute each source's partial distances to sources in the other panel, or its own in a single-panel tile.

    The last matrix column represents terms absent from every source in the tile. The first band weights it by
    the language's vocabulary size (``terms``), and every band subtracts the number of terms it observes.
    """
    members = members.sort_by("number")
    terms = counted["term"].combine_chunks().dictionary_encode()
    num_terms = len(terms.dictionary)
    probs = np.repeat(members["p"].to_numpy()[:, None], num_terms + 1, axis=1)
    probs[
        np.searchsorted(members["number"], counted["number"]), terms.indices.to_numpy()
    ] = counted["p"].to_numpy()
    weights = np.append(
        np.ones(num_terms, np.int64), members["terms"][0].as_py() - num_terms
    )

    panels = members["panel"].to_numpy()
    partner_indices = [
        np.flatnonzero(panels == panels.min() + panels.max() - panel)
        for panel in panels
    ]
    sums = [
        ((probs[indices] - p) ** 2 // (probs[indices] + p)) @ weights
        for p, indices in zip(probs, partner_indices)
    ]
    partner_sources = (
        members["source"].combine_chunks().take(np.concatenate(partner_indices))
    )
    entries = pa.StructArray.from_arrays(
        [partner_sources, np.concatenate(sums)], ["item", "value"]
    )
    sums_by_source = list_array(
        entries, lengths_to_offsets(list(map(len, partner_indices)))
    )
    return pa.table(
        {"lang": members["lang"], "source": members["source"], "sums": sums_by_source}
    )


def count_terms(batch: pa.RecordBatch) -> dict:
    """Return term frequency (``count``) and document frequency (``documents``) per language, source and term."""
    batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
    group_codes = (
        batch[name].dictionary_encode().indices.to_numpy()
        for name in ("lang", "source")
    )
    source_by_row = offsets_to_parent_indices(run_offsets(*group_codes))

    data, offsets = to_bytes_and_offsets(
        pc.binary_replace_slice(batch["text"], 0, 0, " ")
    )
    buffer = np.append(_TERM_BYTES[data], np.zeros(_KEY_BYTES, np.uint8))
    starts, ends = (np.flatnonzero(np.diff(buffer > 0)) + 1).reshape(-1, 2).T
    order, run_starts = sort_words(buffer, starts, ends)

    row_indices = offsets_to_parent_indices(np.searchsorted(starts, offsets))[order]
    is_new_term = np.zeros(len(order), bool)
    is_new_term[run_starts] = True
    is_new_document = is_new_term | (np.diff(row_indices, prepend=-1) != 0)
    group_starts = np.flatnonzero(
        is_new_term | (np.diff(source_by_row[row_indices], prepend=-1) != 0)
    )

    starts, lengths = starts[order[group_starts]], (ends - starts)[order[group_starts]]
    terms = binary_array(
        buffer[ranges(starts, lengths)], lengths_to_offsets(lengths)
    ).view(pa.large_string())
    return {
        "lang": batch["lang"].take(row_indices[group_starts]),
        "source": batch["source"].take(row_indices[group_starts]),
        "term": terms,
        "count": np.diff(group_starts, append=len(order)),
        "documents": np.add.reduceat(is_new_document, group_starts, dtype=np.int64),
    }


def sort_words(
    buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable argsort of the words between ``starts`` and ``ends``, and the start of each run of equal words.

    Words must not contain zero bytes, and the last needs eight bytes of padding after it. A key is eight bytes of a
    word. Each iteration splits all unsorted partitions three ways around their pivot keys. Words below or above the
    pivot keep their keys; words equal to it advance to their next key, or form a run if they have ended.
    """
    read_keys = _make_key_reader(buffer, starts, ends)
    order = np.empty(len(starts), np.int32)
    is_run_start = np.zeros(len(starts), bool)
    words = np.arange(len(starts), dtype=np.int32)
    keys, sizes, offsets, depths = (
        read_keys(words, 0),
        np.array([len(words)]),
        np.array([0]),
        np.array([0]),
    )
    while len(words):
        part_starts = lengths_to_offsets(sizes)[:-1]
        first = keys[part_starts]
        middle = keys[part_starts + sizes // 2]
        last = keys[part_starts + sizes - 1]
        pivots = np.clip(middle, np.minimum(first, last), np.maximum(first, last))
        word_pivots = np.repeat(pivots, sizes)
        lower, equal, higher = (
            np.flatnonzero(op(keys, word_pivots))
            for op in (np.less, np.equal, np.greater)
        )
        num_lower, num_equal = (
            np.diff(np.searchsorted(idx, part_starts), append=len(idx))
            for idx in (lower, equal)
        )

        is_run = ((pivots & 0xFF) == 0) | (num_equal == 1)
        in_run = np.repeat(is_run, num_equal)
        order[ranges((offsets + num_lower)[is_run], num_equal[is_run])] = words[
            equal[in_run]
        ]
        is_run_start[(offsets + num_lower)[is_run]] = True

        tied = words[equal[~in_run]]
        num_tied = num_equal * ~is_run
        keys = np.concatenate(
            [
                keys[lower],
                read_keys(tied, np.repeat(depths, num_tied) + _KEY_BYTES),
                keys[higher],
            ]
        )
        words = np.concatenate([words[lower], tied, words[higher]])
        offsets = np.concatenate(
            [offsets, offsets + num_lower, offsets + num_lower + num_equal]
        )
        depths = np.concatenate([depths, depths + _KEY_BYTES, depths])
        sizes = np.concatenate([num_lower, num_tied, sizes - num_lower - num_equal])
        unsorted = np.flatnonzero(sizes)
        sizes = sizes[unsorted]
        offsets = offsets[unsorted]
        depths = depths[unsorted]
    return order, np.flatnonzero(is_run_start)


def _make_key_reader(
    buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Callable[..., np.ndarray]:
    """Return a function that reads words' sort keys at a given depth. A trailing zero byte marks a word's last key."""
    windows = np.ndarray(len(buffer) - _KEY_BYTES + 1, ">u8", buffer, strides=1)
    masks = np.array(
        [2**64 - 2 ** (64 - 8 * length) for length in range(_KEY_BYTES + 1)], np.uint64
    )
    long_indices = np.flatnonzero(ends - starts >= _MAX_KEY_DEPTH)
    long_words = pa.array(
        [buffer[starts[i] : ends[i]].tobytes() for i in long_indices], pa.large_binary()
    )
    fallback_keys = pc.rank(long_words, tiebreaker="dense").to_numpy() << 8

    def read_keys(words: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        byte_offsets = starts[words] + depths
        keys = (
            windows[byte_offsets]
            & masks[np.minimum(ends[words] - byte_offsets, _KEY_BYTES)]
        )
        at_max_depth = np.flatnonzero(depths == _MAX_KEY_DEPTH)
        keys[at_max_depth] = fallback_keys[
            np.searchsorted(long_indices, words[at_max_depth])
        ]
        return keys

    return read_keys
