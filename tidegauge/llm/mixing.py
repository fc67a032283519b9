"""Weighted source mixing into shards of fixed-length blocks, using only built-in Spark functions.

Each source's documents are concatenated in pseudorandom order and split into blocks of words. A source is
sampled for every slot of an output shard. Each source's draws are numbered across shards and mapped
through a pseudorandom permutation of its blocks, with a new permutation for every epoch.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.core.columns import evaluate_once
from tidegauge.core.lookups import broadcast_if_small
from tidegauge.core.workspace import ensure_checkpoint_dir
from tidegauge.llm.batches import task_count

# DuckDB reference query for the sizes and targets from ``source_mix``. The randomly sampled word counts are omitted.
MIX_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (2 * sum(source_size) OVER unfilled - 0.5 * sum(source_size) OVER ()) / sum(weight) OVER unfilled AS level
    FROM sources WINDOW unfilled AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

# ASCII whitespace other than the space. Replacing it first lets the text be split on spaces without a regex.
_TABS_AND_BREAKS = r"[\x09-\x0D]"
_SWAP_ROUNDS = 48
_SHARDS_PER_STRIPE = 4096


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a mixture. Sizes are measured in words.

    ``weights`` is either a mapping from source to weight (unlisted sources get zero) or a list assigned
    round-robin to the sources in code point order, nulls last. The total word budget is ``budget`` times the
    corpus size. Each source is capped at ``max_epochs`` times its size, and any excess is redistributed.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 42
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"


TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and return the number of words sampled from each document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(documents, TRAINING_MIX).usage()


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture. ``pieces`` maps each shard and slot to the document word ranges that fill it."""

    mix: MixConfig
    documents: DataFrame
    sources: DataFrame
    placed: DataFrame
    pieces: DataFrame
    shards: int

    def usage(self) -> DataFrame:
        """Return each row's id, ``size``, its source's ``source_size`` and ``target``, and the words ``taken``."""
        sampled_counts = self.pieces.groupBy("stream", "offset", "size").agg(
            F.sum("length").alias("taken")
        )
        return (
            self.placed.join(sampled_counts, ["stream", "offset", "size"], "left")
            .fillna({"taken": 0})
            .join(self.sources, "stream", "left")
            .select(
                F.col("id").alias(self.mix.id_column),
                "size",
                "source_size",
                "target",
                "taken",
            )
        )

    def whole_documents(self) -> DataFrame:
        """Return whole input rows, partitioned by shard and ordered by the slots containing their middle words."""
        has_midpoint = F.floor(F.col("size") / 2).between(
            F.col("start"), F.col("start") + F.col("length") - 1
        )
        draws = F.sort_array(F.collect_list(F.struct("shard", "slot", "offset")))
        sampled = (
            self.pieces.where(has_midpoint)
            .groupBy("stream", "offset", "size")
            .agg(draws.alias("turns"))
        )
        # Duplicate rows are indistinguishable, so they split their draws evenly and reuse one duplicate's slots.
        num_draws = F.coalesce(F.array_size("turns"), F.lit(0))
        shared_draws = F.slice(
            F.max(F.struct(num_draws, "turns"))["turns"],
            1,
            F.round(F.avg(num_draws)).cast("int"),
        )
        draws_by_document = (
            self.placed.join(sampled, ["stream", "offset", "size"], "left")
            .groupBy(F.struct("id", "content").alias("identity"))
            .agg(shared_draws.alias("turns"))
            .where(F.size("turns") > 0)
        )
        join_key = F.struct(
            F.col(self.mix.id_column).cast("long").alias("id"), _content_hash(self.mix)
        )
        num_partitions = task_count(self.documents.sparkSession, self.shards)
        return (
            self.documents.select(
                join_key.alias("identity"), F.struct("*").alias("row")
            )
            .join(broadcast_if_small(draws_by_document), "identity")
            .select("row", F.inline("turns"))
            .repartitionById(
                num_partitions,
                F.floor(F.col("shard") * num_partitions / self.shards).cast("int"),
            )
            .sortWithinPartitions("shard", "slot", "offset")
            .select("row.*")
        )

    def blocks(self) -> DataFrame:
        """Return the ``source`` and ``words`` of the block in each ``shard`` and ``slot``."""

        def slice_words(span: Column) -> Column:
            words = F.slice(
                "words", span["start"].cast("int") + 1, span["length"].cast("int")
            )
            return F.struct(
                span["shard"].alias("shard"),
                span["slot"].alias("slot"),
                words.alias("part"),
            )

        texts = self.documents.select(
            _content_hash(self.mix), F.col(self.mix.text_column).alias("text")
        )
        return (
            self.pieces.groupBy("content", "source", "offset")
            .agg(
                F.collect_list(F.struct("shard", "slot", "start", "length")).alias(
                    "cuts"
                )
            )
            .join(texts.dropDuplicates(["content"]), "content")
            .withColumn("words", evaluate_once(_split_words("text")))
            .select("source", "offset", F.inline(F.transform("cuts", slice_words)))
            .groupBy("shard", "slot", "source")
            .agg(
                F.flatten(
                    F.sort_array(F.collect_list(F.struct("offset", "part")))["part"]
                ).alias("words")
            )
        )


def mix_sources(documents: DataFrame, config: MixConfig) -> Mixture:
    """Sample a mixture deterministically. Each source contributes its target, rounded to whole words.

    Null or blank texts have no words and are never sampled; very long texts span many blocks. A null source is
    treated like any other source. All rows are included, even duplicates and rows with a null id. Other columns
    may have any name. Empty input produces an empty mixture.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sizes = documents.select(
        F.col(config.id_column).cast("long").alias("id"),
        _content_hash(config),
        F.col(config.source_column).cast("string").alias("source"),
        F.size(_split_words(config.text_column)).cast("long").alias("size"),
    ).checkpoint()
    sizes = sizes.withColumn("stream", F.xxhash64(F.col("source").isNull(), "source"))
    targets = _compute_targets(
        sizes.groupBy("stream", "source").agg(F.sum("size").alias("source_size")),
        config,
    )
    sources = broadcast_if_small(targets)

    stripe = _hash_stripe(documents.sparkSession, "content")
    doc_offsets = with_prefix_sum(
        sizes, "offset", F.col("size"), ["stream"], ["content", "id"], stripe
    ).checkpoint()
    draws, num_shards = _draw_slots(targets, config)
    slots = _choose_blocks(draws.join(sources, "stream", "left"), config)

    # A document has one piece per block it overlaps. Each piece's ``start`` is relative to the document's start.
    offset = F.col("offset")
    end = F.col("offset") + F.col("size")
    block_words = config.block_words
    pieces = (
        doc_offsets.where(F.col("size") > 0)
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    F.floor(offset / block_words), F.floor((end - 1) / block_words)
                )
            ),
        )
        .withColumn(
            "start", F.greatest(F.col("block") * block_words - offset, F.lit(0))
        )
        .join(slots, ["stream", "block"])
        .withColumn("length", F.least(end, "block_end") - offset - F.col("start"))
        .where(F.col("length") > 0)
    )
    return Mixture(config, documents, sources, doc_offsets, pieces, num_shards)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Permute an index in [0, ``size``) with the keyed swap-or-not shuffle (Hoang, Morris and Rogaway 2012)."""

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SWAP_ROUNDS)), index.cast("long"), swap_or_not
    )


def with_prefix_sum(
    df: DataFrame,
    name: str,
    value: Column,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    stripe: Column,
) -> DataFrame:
    """Add a column ``name`` holding the exclusive prefix sum of ``value`` within each group.

    ``stripe`` splits each group into ranges that fit in a task, and must be non-decreasing in ``order_by``. Only
    the stripe totals are gathered in a single partition. ``df`` is read twice, so it must be deterministic.
    """

    def prefix_sum(
        column: Column, keys: Sequence[str], sort_keys: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(column).over(window) - column

    keys = [*by, "_stripe"]
    striped = df.withColumn("_stripe", stripe)
    stripe_totals = striped.groupBy(*keys).agg(F.sum(value).alias("_total"))
    stripe_offsets = stripe_totals.select(
        *keys, prefix_sum(F.col("_total"), by, ["_stripe"]).alias("_base")
    )
    result = striped.join(stripe_offsets, keys).withColumn(
        name, F.col("_base") + prefix_sum(value, keys, order_by)
    )
    return result.drop("_stripe", "_base")


def _hash_stripe(spark: SparkSession, hash_column: str) -> Column:
    """Return the leading bits of a 64-bit hash, as evenly sized stripes for ``with_prefix_sum`` in hash order."""
    return F.shiftright(
        hash_column,
        64 - int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length(),
    )


def _split_words(text_column: str) -> Column:
    """Split text on ASCII whitespace into an array of non-empty words."""
    normalised = F.regexp_replace(
        F.coalesce(text_column, F.lit("")), _TABS_AND_BREAKS, " "
    )
    return F.array_remove(F.split(normalised, " "), "")


def _content_hash(config: MixConfig) -> Column:
    """Return a seeded hash that distinguishes rows sharing an id and determines row order within a source."""
    return F.xxhash64(
        F.lit(config.seed), config.id_column, config.source_column, config.text_column
    ).alias("content")


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    """Add each source's ``weight``, either looked up by name or assigned round-robin by rank."""
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = broadcast_if_small(
            sources.sparkSession.createDataFrame(
                weight_rows, "name string, weight double"
            )
        )
        return sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        ).fillna({"weight": 0.0})
    order_by = F.asc_nulls_last("source")
    partitioned = (
        sources.repartitionByRange(order_by)
        .withColumn("range", F.spark_partition_id())
        .checkpoint()
    )
    ranked = with_prefix_sum(
        partitioned, "rank", F.lit(1), [], [order_by], F.col("range")
    )
    return ranked.withColumn(
        "weight",
        F.lit([float(weight) for weight in weights])[F.col("rank") % len(weights)],
    )


def _compute_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit of weight until no more sources reach their cap."""
    sources = _assign_weights(sources, config.weights).withColumn(
        "most", F.col("source_size") * float(config.max_epochs)
    )
    sources = sources.checkpoint()
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * level > F.col("most")
        remaining = F.sum("source_size") * float(config.budget) - F.sum(
            F.when(is_capped, F.col("most")).otherwise(0.0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        num_capped, next_level = sources.agg(
            F.count_if(is_capped), F.try_divide(remaining, uncapped_weight)
        ).first()
        if next_level is None or num_capped == prev_num_capped:
            break
        level = max(next_level, level)
        prev_num_capped = num_capped
    target = F.least(F.col("weight") * level, "most")
    return sources.select(
        "stream",
        "source_size",
        target.alias("target"),
        F.least(F.round(target).cast("long"), F.floor("most")).alias("words"),
        F.ceil(F.col("source_size") / config.block_words).alias("blocks"),
    )


def _draw_slots(targets: DataFrame, config: MixConfig) -> tuple[DataFrame, int]:
    """Return the source ``stream`` and its ``draw`` index for each ``shard`` and ``slot``, plus the shard count.

    Independent multinomial draws would miss the targets and exceed the epoch limit, so the draws are
    conditioned on the totals: each source gets one sample per required block, and the samples are permuted.
    """
    size = config.shard_blocks
    last_word = F.col("words") - 1
    source_size = F.col("source_size")
    last_sample = F.floor(last_word / source_size) * F.col("blocks") + F.floor(
        last_word % source_size / config.block_words
    )
    # Generate samples in batches so that a large source is not exploded in a single task.
    samples = (
        targets.where(F.col("words") > 0)
        .withColumn("last", last_sample)
        .withColumn("first", F.explode(F.sequence(F.lit(0), "last", F.lit(size))))
        .repartition("stream", "first")
        .select(
            "stream",
            F.explode(
                F.sequence("first", F.least(F.col("first") + size - 1, "last"))
            ).alias("lot"),
        )
        .withColumn("luck", F.xxhash64(F.lit(config.seed), "stream", "lot"))
    )
    stripe = _hash_stripe(targets.sparkSession, "luck")
    slots = (
        with_prefix_sum(
            samples, "place", F.lit(1), [], ["luck", "stream", "lot"], stripe
        )
        .select(
            "stream",
            F.floor(F.col("place") / size).alias("shard"),
            (F.col("place") % size).alias("slot"),
        )
        .checkpoint()
    )

    counts = slots.groupBy("stream", "shard").count()
    stripe = F.floor(F.col("shard") / _SHARDS_PER_STRIPE)
    offsets = with_prefix_sum(
        counts, "first", F.col("count"), ["stream"], ["shard"], stripe
    )
    draw = (
        F.col("first")
        + F.row_number().over(Window.partitionBy("stream", "shard").orderBy("slot"))
        - 1
    )
    # Slot rows are small but expensive to permute, so Spark must not coalesce these partitions.
    num_shards = (slots.agg(F.max("shard")).first()[0] or 0) + 1
    sharded = slots.repartition(
        task_count(targets.sparkSession, num_shards), "stream", "shard"
    )
    return (
        sharded.join(offsets, ["stream", "shard"]).select(
            "stream", "shard", "slot", draw.alias("draw")
        ),
        num_shards,
    )


def _choose_blocks(slots: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each slot a ``block``. A source's partial block ends each epoch; its last draw stops at the target."""
    block_words = config.block_words
    slots = slots.withColumns(
        {
            "full_blocks": F.floor(F.col("source_size") / block_words),
            "epoch": F.floor(F.col("draw") / F.col("blocks")),
            "turn": F.col("draw") % F.col("blocks"),
        }
    )
    position = F.col("turn")
    full_blocks = F.col("full_blocks")
    permuted = permute_index(
        position, full_blocks, F.xxhash64(F.lit(config.seed), "stream", "epoch")
    )
    remaining_words = (
        F.col("words") - F.col("epoch") * F.col("source_size") - position * block_words
    )
    return (
        slots.withColumn(
            "block",
            evaluate_once(F.when(position < full_blocks, permuted).otherwise(position)),
        )
        .withColumn(
            "block_end",
            F.col("block") * block_words + F.least(F.lit(block_words), remaining_words),
        )
        .select("stream", "block", "shard", "slot", "block_end")
    )
