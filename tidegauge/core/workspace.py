"""Durable intermediate results, stored in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Thread
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

_OBSERVATION_WAIT_S = 30
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """This session's folder under ``spark.checkpoint.dir``. Only local mode may leave it unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tidegauge-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path under the checkpoint directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{ensure_checkpoint_dir(spark)}/output-{uuid4().hex}"
    )


def checkpoint_with_fresh_stats(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with accurate size statistics, for use in iterative joins.

    A checkpoint inherits its plan's size estimate, which every join multiplies. Caching first measures the actual size.
    """
    cached_df = rows.persist()
    cached_df.count()
    checkpointed_df = cached_df.select("*").checkpoint()
    cached_df.unpersist()
    return checkpointed_df


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same pass."""
    ensure_checkpoint_dir(rows.sparkSession)
    return write_with_metrics(rows, lambda df: df.checkpoint(), metrics)


def write_with_metrics(
    rows: DataFrame, write: Callable[[DataFrame], DataFrame], metrics: dict[str, Column]
) -> tuple[DataFrame, dict]:
    """Write ``rows`` and compute aggregate metrics in the same pass. ``write`` must read back and return the data."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    written_df = write(rows.observe(observation, *aggregates))
    # Observed metrics arrive via the event queue, which can overflow on a very busy cluster, so wait with a timeout.
    observed: list[dict] = []
    observer_thread = Thread(
        target=lambda: observed.append(observation.get), daemon=True
    )
    observer_thread.start()
    observer_thread.join(_OBSERVATION_WAIT_S)
    return written_df, (
        observed[0] if any(observed) else written_df.agg(*aggregates).first().asDict()
    )


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action, rather than on garbage collection, for DataFrames created in this context."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
