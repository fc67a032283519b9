"""URL filtering against allow and block lists, using Bloom filter cascades (Larisch et al. 2017) instead of a join.

A URL's lookup keys are its host and parent domains, each combined with the prefixes of its path. One cascade
separates listed keys from all other keys in the corpus, and a second separates blocked keys from allowed ones.

A cascade's first level encodes the members. The second encodes the false positives of the first, the third encodes
the members that are false positives of the second, and so on until none remain. A key is a member if it passes
an odd number of levels. Lookups are exact for every key in the corpus; any other key may be misclassified.
"""

import math
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.core.columns import evaluate_once
from tidegauge.core.workspace import checkpoint_with_metrics
from tidegauge.llm.batches import (
    Batches,
    list_lengths,
    list_array,
    map_partitions,
    lengths_to_offsets,
    splitmix64_mix,
)
from tidegauge.session import max_broadcast_bytes

RULE_SCHEMA = "host string, path string, verdict string"
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# DuckDB SQL equivalent of ``url_filter``.
URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path, translate(
        regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS host
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_NUM_PROBES = 8
_MAX_FALSE_POSITIVE_RATE = 0.01
_HASH_SCHEMA = "high long, low long"


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the URL of every page. URLs that match no rule are allowed."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return apply_url_rules(pages, spark.createDataFrame(URL_RULES, RULE_SCHEMA))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, best matching ``rule`` (host and path concatenated) and ``verdict``.

    ``rules`` has ``host``, ``path`` and a ``verdict`` of allow or block. A rule matches its host and all
    subdomains if its path is a prefix of the URL's. The longest rule wins, with ties broken by longer host and
    then in favour of block. Unmatched URLs get the ``default`` verdict. Rules with no host, an unknown verdict,
    or a non-empty path without a leading slash are ignored; a null path is treated as empty.

    A URL that is null or lacks ``://`` has an empty host and path. Very long URLs are not truncated.
    Every row gets a result regardless of its id. Other columns are ignored. Empty input gives empty output.
    """
    rule_keys, metrics = checkpoint_with_metrics(
        _rule_keys(rules),
        count=F.count("*"),
        depths=F.collect_set("depth"),
        lengths=F.collect_set("path_length"),
    )
    url = F.coalesce(url_column, F.lit(""))
    urls = pages.select(
        F.col(id_column).cast("long").alias("id"),
        F.translate(
            F.regexp_extract(url, _HOST_PATH_PATTERN, 1),
            ascii_uppercase,
            ascii_lowercase,
        ).alias("host"),
        F.regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
    )
    keys = _candidate_keys(sorted(metrics["depths"]), sorted(metrics["lengths"]))
    universe = urls.select(F.inline(F.transform(keys, key_hash)))
    universe_size = universe.agg(F.approx_count_distinct("high")).first()[0]

    # If the cascades are too large to broadcast, shard the keys and apply one shard per pass.
    estimated_bytes = estimate_cascade_bytes(
        metrics["count"], universe_size
    ) + estimate_cascade_bytes(metrics["count"], metrics["count"])
    num_shards = max(
        math.ceil(estimated_bytes / max(max_broadcast_bytes(pages.sparkSession), 1024)),
        1,
    )
    result = urls.withColumn("best", F.lit(None))
    for shard in range(num_shards):
        keyed = (result.checkpoint() if shard else result).withColumn(
            "keys", evaluate_once(keys)
        )
        result = _with_best_rule(
            keyed, rule_keys, universe, universe_size // num_shards, shard, num_shards
        ).drop("keys")

    verdict = (
        F.when(F.col("best").isNull(), default)
        .when(F.col("best.is_blocked"), "block")
        .otherwise("allow")
    )
    return result.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("best.key").alias("rule"),
        verdict.alias("verdict"),
    )


def _rule_keys(rules: DataFrame) -> DataFrame:
    """Return the key hash, ``is_blocked``, host ``depth`` and ``path_length`` of each distinct valid rule."""
    host = F.col("host")
    path = F.col("path")
    verdict = F.col("verdict")
    return (
        rules.withColumn("host", F.translate(host, ascii_uppercase, ascii_lowercase))
        .withColumn("path", F.coalesce(path, F.lit("")))
        .where(
            host.rlike("^[^/]+$")
            & ((path == "") | path.startswith("/"))
            & verdict.isin("allow", "block")
        )
        .groupBy("host", "path")
        .agg(F.bool_or(verdict == "block").alias("is_blocked"))
        .withColumn("key", key_hash(F.concat(host, path)))
        .select(
            "key.*",
            "is_blocked",
            F.size(F.split(host, "[.]")).alias("depth"),
            F.length(path).alias("path_length"),
        )
    )


def _candidate_keys(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Build a URL's lookup keys, limited to the host depths and path lengths that occur in the rules."""
    domains = F.array(
        *[F.substring_index("host", ".", -depth) for depth in host_depths]
    ).cast("array<string>")
    prefix_lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"),
        lambda length: length <= F.length("path"),
    )

    def build_domain_keys(domain: Column) -> Column:
        return F.transform(
            prefix_lengths, lambda length: F.concat(domain, F.left("path", length))
        )

    return F.flatten(F.transform(F.array_distinct(domains), build_domain_keys))


def _with_best_rule(
    urls: DataFrame,
    rule_keys: DataFrame,
    universe: DataFrame,
    universe_size: int,
    shard: int,
    num_shards: int,
) -> DataFrame:
    """Update ``best`` with the matching rules whose keys hash to ``shard``."""
    rule_keys, universe = (
        keys.where(F.pmod("high", F.lit(num_shards)) == shard)
        for keys in (rule_keys, universe)
    )
    hashes = rule_keys.select("high", "low")
    listed_cascade = build_cascade(hashes, universe, universe_size)
    blocked_cascade = build_cascade(
        rule_keys.where(F.col("is_blocked")).select("high", "low"),
        hashes,
        hashes.count(),
    )
    cascades_broadcast = urls.sparkSession.sparkContext.broadcast(
        (listed_cascade.levels, blocked_cascade.levels)
    )

    @F.arrow_udf("array<boolean>")
    def lookup_verdicts(keys: pa.Array) -> pa.Array:
        high, low = (field.to_numpy() for field in keys.flatten().flatten())
        is_listed, is_blocked = (
            BloomCascade(levels).contains(high, low)
            for levels in cascades_broadcast.value
        )
        return list_array(
            pa.array(is_blocked, mask=~(is_listed & (high % num_shards == shard))),
            lengths_to_offsets(list_lengths(keys)),
        )

    def rank_rule(key: Column, is_blocked: Column) -> Column:
        host_end = F.instr(F.concat(key, F.lit("/")), "/")
        rank = [F.length(key).alias("length"), host_end.alias("host_end")]
        return F.when(
            is_blocked.isNotNull(),
            F.struct(*rank, key.alias("key"), is_blocked.alias("is_blocked")),
        )

    return (
        urls.withColumn("verdicts", lookup_verdicts(F.transform("keys", key_hash)))
        .withColumn(
            "best",
            F.greatest("best", F.array_max(F.zip_with("keys", "verdicts", rank_rule))),
        )
        .drop("verdicts")
    )


def key_hash(key: Column) -> Column:
    """Return a 128-bit hash of the key, as a struct of ``high`` and ``low``."""
    return F.struct(
        F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low")
    )


class BloomCascade(NamedTuple):
    """A Bloom filter cascade, with each level's bit array packed into bytes."""

    levels: list[np.ndarray]

    def contains(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return a boolean membership mask for the keys with these hashes."""
        is_member = np.zeros(len(high), bool)
        candidates = np.arange(len(high))
        for depth, bits in enumerate(self.levels):
            candidates = candidates[
                _might_contain(bits, depth, high[candidates], low[candidates])
            ]
            is_member[candidates] = depth % 2 == 0
        return is_member


def estimate_cascade_bytes(num_members: int, universe_size: int) -> int:
    """Conservatively estimate a cascade's size as its first level plus twice the maximum size of the second."""
    return _level_bytes(num_members, universe_size) + 2 * _level_bytes(
        num_members, num_members
    )


def build_cascade(
    members: DataFrame, universe: DataFrame, universe_size: int
) -> BloomCascade:
    """Build a cascade that separates ``members`` from the rest of ``universe``, both given as ``high`` and ``low``.

    The universe has about ``universe_size`` keys and may contain duplicates. It is scanned once and not shuffled:
    only keys that pass the first level are processed further.
    """
    members, metrics = checkpoint_with_metrics(members.distinct(), count=F.count("*"))
    levels = []
    included = members
    excluded = universe
    num_excluded = universe_size
    while metrics["count"]:
        levels.append(
            _build_bloom_filter(
                included, len(levels), _level_bytes(metrics["count"], num_excluded)
            )
        )
        false_positives = _apply_bloom_filter(excluded, len(levels) - 1, levels[-1])
        if len(levels) == 1:
            false_positives = false_positives.distinct().subtract(members)
        excluded = included
        num_excluded = metrics["count"]
        included, metrics = checkpoint_with_metrics(false_positives, count=F.count("*"))
    return BloomCascade(levels)


def _level_bytes(num_included: int, num_excluded: int) -> int:
    """Size a level so that its expected false positives don't outnumber the keys it encodes."""
    error_rate = min(
        max(num_included, 1) / max(num_excluded, 1), _MAX_FALSE_POSITIVE_RATE
    )
    return math.ceil(
        -_NUM_PROBES * num_included / math.log1p(-(error_rate ** (1 / _NUM_PROBES))) / 8
    )


def _bit_positions(
    num_bytes: int, depth: int, high: np.ndarray, low: np.ndarray, probe: int
) -> np.ndarray:
    salt = splitmix64_mix(np.array([depth * _NUM_PROBES + probe + 1], np.uint64))
    return (
        splitmix64_mix(
            splitmix64_mix(high.view(np.uint64) ^ salt) + low.view(np.uint64)
        )
        % (8 * num_bytes)
    ).astype(np.int64)


def _might_contain(
    bits: np.ndarray, depth: int, high: np.ndarray, low: np.ndarray
) -> np.ndarray:
    candidates = np.arange(len(high))
    for probe in range(_NUM_PROBES):
        positions = _bit_positions(
            len(bits), depth, high[candidates], low[candidates], probe
        )
        candidates = candidates[bits[positions >> 3] >> (positions & 7) & 1 == 1]
    return candidates


def _build_bloom_filter(keys: DataFrame, depth: int, num_bytes: int) -> np.ndarray:
    """Build one cascade level. Each task fills a partial filter, and Spark ORs their 64-bit words together."""

    def build_partial_filter(batches: Batches) -> list[dict]:
        words = np.zeros(math.ceil(num_bytes / 8), "<i8")
        for batch in batches:
            for probe in range(_NUM_PROBES):
                positions = _bit_positions(
                    num_bytes,
                    depth,
                    batch["high"].to_numpy(),
                    batch["low"].to_numpy(),
                    probe,
                )
                np.bitwise_or.at(words, positions >> 6, 1 << (positions & 63))
        return [{"place": np.flatnonzero(words), "word": words[words != 0]}]

    partial_filters = map_partitions(
        keys, build_partial_filter, "place long, word long"
    )
    merged = (
        partial_filters.groupBy("place").agg(F.bit_or("word").alias("word")).toArrow()
    )
    words = np.zeros(math.ceil(num_bytes / 8), "<i8")
    words[merged["place"].to_numpy()] = merged["word"].to_numpy()
    return words.view(np.uint8)[:num_bytes]


def _apply_bloom_filter(keys: DataFrame, depth: int, bits: np.ndarray) -> DataFrame:
    bits_broadcast = keys.sparkSession.sparkContext.broadcast(bits)

    def filter_batch(batch: pa.RecordBatch) -> dict:
        high = batch["high"].to_numpy()
        low = batch["low"].to_numpy()
        matches = _might_contain(bits_broadcast.value, depth, high, low)
        return {"high": high[matches], "low": low[matches]}

    return map_partitions(
        keys, lambda batches: map(filter_batch, batches), _HASH_SCHEMA
    )
