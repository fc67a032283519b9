"""Anomaly detectors based on group statistics: z-scores, IQR fences, percentiles and bands."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.core.lookups import Lookup, join_groups
from tidegauge.core.quantiles import approximate_quantiles, exact_quantiles
from tidegauge.core.sequences import Sequences, build_materialised_sequences
from tidegauge.functions import bucket_start
from tidegauge.model import METRIC_KEY, SERIES_KEY, TOLERANCE, PerMetric
from tidegauge.operators.preparation import Scaler

# Detectors that compare each value with statistics of its whole group.
#
# Values must be finite or null. A null value or an undefined score is never an anomaly.

_QUARTILES = {"q1": 0.25, "q3": 0.75}


def is_out_of_bounds(
    value_col: str, low: str, high: str, tolerance: float = 0.0
) -> Column:
    """Check whether a value is below ``low`` or above ``high`` by more than ``tolerance``. Null bounds are ignored."""
    return F.coalesce(
        (F.col(low) - F.col(value_col) > tolerance)
        | (F.col(value_col) - F.col(high) > tolerance),
        F.lit(False),
    )


def zscore(
    points: DataFrame,
    threshold: float | PerMetric,
    by: Sequence[str] = METRIC_KEY,
    column: str = "value",
    min_sd: float = 0.0,
) -> DataFrame:
    """Flag points by absolute z-score, using the population standard deviation. Constant groups get a null score."""
    scaler = Scaler.fit(points, [column], by)
    sd = scaler.statistic(column, "sd")
    score = F.when((sd > 0) & (sd >= min_sd), F.abs(scaler.standard(column)))
    scored_df = scaler.attach_to(points).select(*points.columns, score.alias("score"))
    return scored_df.withColumn(
        "is_anomaly",
        F.coalesce(F.col("score") > PerMetric.of(threshold).column(), F.lit(False)),
    )


def interquartile_fences(
    points: DataFrame,
    k: float = 1.5,
    by: Sequence[str] = METRIC_KEY,
    column: str = "value",
    rank_error: float | None = None,
) -> DataFrame:
    """Compute ``q1``, ``q3`` and the bounds ``k`` interquartile ranges beyond them for each group.

    The quartiles are exact unless ``rank_error`` is set.
    """
    if rank_error is None:
        quartiles = exact_quantiles(points, by, column, _QUARTILES)
    else:
        quartiles = approximate_quantiles(points, by, column, _QUARTILES, rank_error)
    return quartiles.withColumns(
        {
            "lower_bound": F.col("q1") - k * (F.col("q3") - F.col("q1")),
            "upper_bound": F.col("q3") + k * (F.col("q3") - F.col("q1")),
        }
    )


def iqr(
    points: DataFrame,
    k: float = 1.5,
    by: Sequence[str] = METRIC_KEY,
    column: str = "value",
    rank_error: float | None = None,
    tolerance: float = 0.0,
) -> DataFrame:
    """Flag values outside their group's ``interquartile_fences``. The score is the distance beyond the nearer fence."""
    fences = Lookup(interquartile_fences(points, k, by, column, rank_error), by)
    return fences.attach_to(points).withColumns(
        {
            "score": F.greatest(
                F.col("lower_bound") - F.col(column),
                F.col(column) - F.col("upper_bound"),
            ),
            "is_anomaly": is_out_of_bounds(
                column, "lower_bound", "upper_bound", tolerance
            ),
        }
    )


def sigma_band(
    series: Sequences,
    k: float | PerMetric,
    low: float | None = None,
    high: float | None = None,
) -> Sequences:
    """Flag values more than ``k`` sample standard deviations from their series' mean.

    A fixed ``low`` or ``high`` bound overrides that side of the band.
    """
    with_stats = series.with_totals(
        _mean=F.avg("value"),
        _sd=F.stddev_samp("value"),
        _low=F.min("value"),
        _high=F.max("value"),
    )
    centre = F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise(
        F.col("_mean")
    )
    half_width = PerMetric.of(k).column() * F.when(
        F.col("_low") == F.col("_high"), 0 * F.col("_sd")
    ).otherwise(F.col("_sd"))
    with_bounds = with_stats.with_columns(
        lower_bound=centre - half_width if low is None else F.lit(float(low)),
        upper_bound=centre + half_width if high is None else F.lit(float(high)),
    )
    return with_bounds.drop("_mean", "_sd", "_low", "_high").with_columns(
        score=F.greatest(
            F.col("lower_bound") - F.col("value"), F.col("value") - F.col("upper_bound")
        ),
        is_anomaly=is_out_of_bounds("value", "lower_bound", "upper_bound", TOLERANCE),
    )


def band_violation(
    points: DataFrame, forecast: DataFrame, by: Sequence[str] = METRIC_KEY
) -> DataFrame:
    """Flag points outside the prediction interval. ``forecast`` must have one row per group and ``ts``."""
    joined_df = join_groups(
        points,
        forecast.select(*by, "ts", "yhat", "yhat_lower", "yhat_upper"),
        [*by, "ts"],
        "left",
    )
    return flag_outside_band(joined_df)


def flag_outside_band(df: DataFrame) -> DataFrame:
    """Score and flag rows that already have ``yhat_lower`` and ``yhat_upper``."""
    return df.withColumns(
        {
            "score": F.greatest(
                F.col("yhat_lower") - F.col("value"),
                F.col("value") - F.col("yhat_upper"),
            ),
            "is_anomaly": is_out_of_bounds(
                "value", "yhat_lower", "yhat_upper", TOLERANCE
            ),
        }
    )


def flag_above_quantile(
    scored_df: DataFrame,
    quantile: float,
    by: Sequence[str] = METRIC_KEY,
    fit_on: Column | None = None,
    column: str = "score",
    relative_tolerance: float = 0.0,
) -> DataFrame:
    """Flag scores strictly above their group's exact ``quantile``, which is appended as ``threshold``.

    ``fit_on`` filters the rows used to compute the threshold, such as the training rows. The
    scores are checkpointed so that the upstream model runs only once.
    """
    scored_df = scored_df.checkpoint()
    thresholds = exact_quantiles(
        scored_df if fit_on is None else scored_df.where(fit_on),
        by,
        column,
        {"threshold": quantile},
    )
    is_anomaly = F.coalesce(
        F.col(column) - F.col("threshold") > relative_tolerance * F.abs("threshold"),
        F.lit(False),
    )
    return (
        Lookup(thresholds, by).attach_to(scored_df).withColumn("is_anomaly", is_anomaly)
    )


# Fit bands once, check new points against them, and merge the violations into incidents.


def fit_bands(points: DataFrame, by: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Compute the ``mean`` and sample standard deviation ``sd`` of each non-constant group. Values must be finite."""
    moments = points.groupBy(*by).agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        (F.min("value") < F.max("value")).alias("varies"),
    )
    return moments.where(F.col("varies") & (F.col("sd") > 0)).drop("varies")


def band_violations(points: DataFrame, bands: Lookup, threshold: float) -> DataFrame:
    """Return points more than ``threshold`` standard deviations from their mean, with that distance as ``score``."""
    scored_df = bands.attach_to(points, "inner").select(
        *points.columns,
        (F.abs(F.col("value") - F.col("mean")) / F.col("sd")).alias("score")
    )
    return scored_df.where(F.col("score") - threshold > TOLERANCE)


def merge_incidents(
    intervals: DataFrame, gap: timedelta, by: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Merge intervals (``start_ts``, ``end_ts``, ``points``, ``score``) that are less than ``gap`` apart."""
    # Intervals that start in the same bucket always belong to one incident, so pre-aggregate them before sorting.
    bucketed_df = intervals.groupBy(
        *by, bucket_start("start_ts", gap).alias("_bucket")
    ).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("points").alias("points"),
        F.max("score").alias("score"),
    )
    with_prior_end = build_materialised_sequences(
        bucketed_df, by, ["_bucket"]
    ).with_highest_before("_reach", "end_ts")
    incident_start = F.when(F.col("start_ts") < F.col("_reach") + gap, None).otherwise(
        F.col("start_ts")
    )
    with_starts = with_prior_end.with_columns(_opens=incident_start).with_nearest(
        earlier={"_opened": "_opens"}, later={}
    )
    incidents = with_starts.rows.groupBy(
        *by, F.coalesce("_opens", "_opened").alias("start_ts")
    )
    return incidents.agg(
        F.max("end_ts").alias("end_ts"),
        F.sum("points").alias("points"),
        F.max("score").alias("score"),
    )
