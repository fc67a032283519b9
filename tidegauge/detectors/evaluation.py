"""Evaluate detectors on unlabelled series by injecting synthetic anomalies and measuring recall."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.core.lookups import join_groups
from tidegauge.core.sequences import Sequences
from tidegauge.model import METRIC_KEY


def inject_spikes(
    series: Sequences, every: int = 97, deviations: float = 5.0
) -> Sequences:
    """Add ``deviations`` per-series population standard deviations to each ``every``-th value and set ``is_planted``.

    Constant series get no spikes. Use a prime spacing to avoid aligning the spikes with a seasonal period.
    """
    with_stats = series.with_totals(
        _sd=F.stddev_pop("value"), _low=F.min("value"), _high=F.max("value")
    )
    is_planted = (F.col("_low") < F.col("_high")) & ((F.col("pos") + 1) % every == 0)
    spiked_value = F.when(
        is_planted, F.col("value") + deviations * F.col("_sd")
    ).otherwise(F.col("value"))
    return with_stats.with_columns(value=spiked_value, is_planted=is_planted).drop(
        "_sd", "_low", "_high"
    )


def recall_report(
    points: DataFrame, flagged: Mapping[str, DataFrame], by: Sequence[str] = METRIC_KEY
) -> DataFrame:
    """Report ``recall`` per group and ``detector``, with counts of total and flagged points.

    The counts are ``points`` (total), ``planted`` (injected spikes), ``found`` (detected spikes) and
    ``other_flags`` (other flagged points). ``flagged`` maps each detector name to the points it flagged.
    ``recall`` is null for groups with no injected spikes.
    """
    detector_dfs = (
        df.select(*by, "is_planted", F.lit(name).alias("detector"))
        for name, df in flagged.items()
    )
    flag_counts = (
        reduce(DataFrame.union, detector_dfs)
        .groupBy(*by, "detector")
        .agg(
            F.count_if("is_planted").alias("found"),
            F.count_if(~F.col("is_planted")).alias("other_flags"),
        )
    )
    totals = points.groupBy(*by).agg(
        F.count("*").alias("points"), F.count_if("is_planted").alias("planted")
    )
    detector_totals = totals.select(
        *by, F.explode(F.lit(list(flagged))).alias("detector"), "points", "planted"
    )
    report = join_groups(
        detector_totals, flag_counts, [*by, "detector"], "left"
    ).fillna(0, ["found", "other_flags"])
    return report.withColumn("recall", F.try_divide("found", "planted"))
