"""Prepare time series for analysis: fill missing values, deduplicate, and resample."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.core.columns import quoted
from tidegauge.core.lookups import Lookup
from tidegauge.core.sequences import Sequences, plan_layout, build_sequences
from tidegauge.functions import bucket_start, finite_or_null, is_finite, micros
from tidegauge.model import METRIC_KEY, SERIES_KEY

# Imputation from neighbouring rows. Only nulls count as missing, and fills use row position rather than time.


def forward_fill(series: Sequences, columns: Sequence[str]) -> Sequences:
    """Replace each null with the previous non-null value."""
    return fill_missing(series, forward=columns)


def backward_fill(series: Sequences, columns: Sequence[str]) -> Sequences:
    """Replace each null with the next non-null value."""
    return fill_missing(series, backward=columns)


def interpolate(series: Sequences, columns: Sequence[str]) -> Sequences:
    """Fill nulls by linear interpolation. Leading nulls remain, and trailing nulls take the last non-null value."""
    return fill_missing(series, linear=columns)


def clean(
    series: Sequences, numeric: Sequence[str] = ("value",), other: Sequence[str] = ()
) -> Sequences:
    """Interpolate the numeric columns, then fill all columns backward, then forward."""
    return fill_missing(
        series, linear=numeric, backward=[*numeric, *other], forward=other
    )


def clean_labelled(
    points: DataFrame, by: Sequence[str], order: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Apply ``clean`` to the value and ``labels`` columns, with each series sorted by ``order``.

    If a series has one distinct value per label, every fill yields that value, so its points are sorted without
    the labels, which are joined back afterwards. Only series with a varying label keep their labels during the sort.
    """
    labels_vary = F.array_contains(
        F.array(*(F.min(name) != F.max(name) for name in map(quoted, labels))), True
    )
    # Without the checkpoint, Spark optimises away the ``distinct`` and sorts all points to compute the string min/max.
    label_sets = points.select(*by, *map(quoted, labels)).distinct().checkpoint()
    series_labels = label_sets.groupBy(*by).agg(
        F.coalesce(labels_vary, F.lit(False)).alias("_changes"),
        *(F.min(quoted(name)).alias(name) for name in labels),
    )
    label_lookup = Lookup(series_labels, by, changing=F.count_if("_changes"))
    columns = list(map(quoted, points.columns))

    def clean_with_constant_labels(rows: DataFrame) -> DataFrame:
        return label_lookup.attach_to(
            clean(build_sequences(rows.drop(*labels), by, order)).rows
        ).select(*columns)

    if not label_lookup.measured["changing"]:
        return clean_with_constant_labels(points)
    varying_series = Lookup(label_lookup.rows.where(F.col("_changes")).select(*by), by)
    filled = clean(
        build_sequences(varying_series.attach_to(points, "semi"), by, order),
        other=labels,
    ).rows
    return clean_with_constant_labels(varying_series.attach_to(points, "anti")).union(
        filled.select(*columns)
    )


def fill_missing(
    series: Sequences,
    linear: Sequence[str] = (),
    backward: Sequence[str] = (),
    forward: Sequence[str] = (),
) -> Sequences:
    """Interpolate, backward-fill and forward-fill the respective columns, in that order and in a single pass."""
    non_null_positions = {}
    prev_columns = {}
    next_columns = {}
    fill_exprs = {}
    for index, name in enumerate(dict.fromkeys([*linear, *backward, *forward])):
        before = f"_before{index}"
        after = f"_after{index}"
        candidates = [quoted(name)]
        if name in linear:
            non_null_positions[f"_at{index}"] = F.when(
                F.col(quoted(name)).isNotNull(), F.col("pos")
            )
            prev_columns |= {before: name, f"{before}_at": f"_at{index}"}
            next_columns |= {after: name, f"{after}_at": f"_at{index}"}
            fraction = (F.col("pos") - F.col(f"{before}_at")) / (
                F.col(f"{after}_at") - F.col(f"{before}_at")
            )
            candidates += [
                F.col(before) + (F.col(after) - F.col(before)) * fraction,
                before,
            ]
        if name in backward:
            next_columns[after] = name
            candidates.append(after)
        if name in forward:
            prev_columns[before] = name
            candidates.append(before)
        fill_exprs[name] = F.coalesce(*candidates)
    return (
        series.with_columns(**non_null_positions)
        .with_nearest(prev_columns, next_columns)
        .with_columns(**fill_exprs)
        .drop(*non_null_positions, *prev_columns, *next_columns)
    )


def count_nulls(
    rows: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the row count (``points``) and null count (``missing``) per group and ``column_name``."""
    counts = [F.count_if(F.col(quoted(name)).isNull()) for name in columns]
    totals = rows.groupBy(*by).agg(
        F.count("*").alias("points"), F.array(*counts).alias("counts")
    )
    per_column = F.explode(F.map_from_arrays(F.lit(list(columns)), "counts")).alias(
        "column_name", "missing"
    )
    return totals.select(*by, "points", per_column)


def fill_profile(
    series: Sequences,
    report_by: Sequence[str],
    numeric: Sequence[str],
    other: Sequence[str],
) -> DataFrame:
    """Count the nulls in each column before ``clean`` and after each of its fill stages.

    No values are filled: the counts are derived from each series' first and last non-null positions.
    """

    def null_counts_by_stage(name: str) -> Column:
        non_null_pos = F.when(F.col(quoted(name)).isNotNull(), F.col("pos"))
        missing = F.count_if(F.col(quoted(name)).isNull())
        unfillable = F.when(missing == F.count("*"), F.count("*")).otherwise(0)
        leading = F.coalesce(F.min(non_null_pos), F.count("*"))
        trailing = F.count("*") - F.coalesce(F.max(non_null_pos) + 1, F.lit(0))
        remaining = (leading, unfillable) if name in numeric else (missing, trailing)
        return F.array(missing, *remaining, unfillable)

    columns = [*numeric, *other]
    per_series = series.rows.groupBy(*series.by).agg(
        F.count("*").alias("points"),
        F.array(*map(null_counts_by_stage, columns)).alias("counts"),
    )
    per_column = F.explode(F.map_from_arrays(F.lit(columns), "counts")).alias(
        "column_name", "stages"
    )
    stages = ("missing_raw", "after_interpolation", "after_backward", "after_forward")
    totals = {
        stage: F.sum(F.col("stages")[index]) for index, stage in enumerate(stages)
    }
    column_counts = per_series.select(*report_by, "points", per_column)
    return column_counts.groupBy(*report_by, "column_name").agg(
        F.sum("points").alias("points"),
        *[column.alias(name) for name, column in totals.items()],
    )


# Deduplication. Partial aggregation merges duplicates before the shuffle, so heavily duplicated keys are safe.


def newest_per_key(
    rows: DataFrame, keys: Sequence[str], newest_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``newest_by``."""
    non_key_columns = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*non_key_columns), F.struct(*newest_by)).alias("_newest")
    )
    return latest.select(*keys, "_newest.*").select(*rows.columns)


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Keep the finite ``value`` with the highest ``sample_id`` for each ``series_ref`` and ``ts``."""
    finite_samples = samples.where(is_finite("value"))
    return finite_samples.groupBy("series_ref", "ts").agg(
        F.max_by("value", "sample_id").alias("value")
    )


def first_per_timestamp(
    points: DataFrame | Sequences, by: Sequence[str] = SERIES_KEY
) -> Sequences:
    """Sort each series by time and deduplicate on ``ts``, keeping the lowest ``point_id``."""
    groups = points if isinstance(points, Sequences) else plan_layout(points, by)
    return groups.one_per(["ts"], "point_id", lowest=True)


def last_per_second(points: DataFrame, by: Sequence[str] = SERIES_KEY) -> Sequences:
    """Truncate ``ts`` to seconds and sort each series by time, keeping the highest ``point_id`` per second."""
    truncated = points.withColumn("ts", bucket_start("ts", timedelta(seconds=1)))
    return plan_layout(truncated, by).one_per(["ts"], "point_id", lowest=False)


# Resampling of irregular points to a fixed interval.

# Time grids are generated in chunks of this many buckets, so that no row holds a large array.
_BUCKETS_PER_CHUNK = 10_000


def bucket_sums(
    points: DataFrame, interval: timedelta, by: Sequence[str] = METRIC_KEY
) -> DataFrame:
    """Sum (``total``) and count (``points``) finite values per group and non-empty bucket. Supports streaming."""
    buckets = points.groupBy(*by, bucket_start("ts", interval).alias("ts"))
    return buckets.agg(
        F.sum(finite_or_null("value")).alias("total"),
        F.count(finite_or_null("value")).alias("points"),
    )


def resample_sum(
    points: DataFrame,
    interval: timedelta = timedelta(minutes=5),
    by: Sequence[str] = METRIC_KEY,
) -> DataFrame:
    """Compute ``bucket_sums`` and zero-fill the gaps between each group's first and last bucket."""
    step = micros(interval)
    chunk_span = step * _BUCKETS_PER_CHUNK
    sums = bucket_sums(points, interval, by).checkpoint()
    bounds = sums.groupBy(*by).agg(
        F.unix_micros(F.min("ts")).alias("_first"),
        F.unix_micros(F.max("ts")).alias("_last"),
    )
    chunks = bounds.withColumn(
        "_start", F.explode(F.sequence("_first", "_last", F.lit(chunk_span)))
    ).repartition(*by, "_start")
    grid = chunks.withColumn(
        "_time",
        F.explode(
            F.sequence(
                "_start",
                F.least("_last", F.col("_start") + (chunk_span - step)),
                F.lit(step),
            )
        ),
    )
    zeros = grid.select(
        *by,
        F.timestamp_micros("_time").alias("ts"),
        F.lit(0.0).alias("total"),
        F.lit(0).cast("long").alias("points"),
    )
    return (
        sums.unionByName(zeros)
        .groupBy(*by, "ts")
        .agg(F.sum("total").alias("total"), F.sum("points").alias("points"))
    )


def future_times(last_times: DataFrame, periods: int, interval: timedelta) -> DataFrame:
    """Explode each row into the next ``periods`` timestamps after its ``ts``, spaced ``interval`` apart."""
    steps = last_times.withColumn(
        "_step", F.explode(F.sequence(F.lit(0), F.lit(periods)))
    ).where(F.col("_step") > 0)
    return steps.withColumn(
        "ts",
        F.timestamp_micros(
            F.unix_micros("ts") + F.col("_step") * F.lit(micros(interval)).cast("long")
        ),
    ).drop("_step")


def future_grid(
    points: DataFrame,
    periods: int = 100,
    interval: timedelta = timedelta(seconds=15),
    by: Sequence[str] = METRIC_KEY,
) -> DataFrame:
    """Return each group's distinct timestamps, plus ``periods`` future timestamps flagged with ``is_future``."""
    future = future_times(
        points.groupBy(*by).agg(F.max("ts").alias("ts")), periods, interval
    )
    return (
        points.select(*by, "ts")
        .distinct()
        .withColumn("is_future", F.lit(False))
        .unionByName(future.withColumn("is_future", F.lit(True)))
    )
