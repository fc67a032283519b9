"""Helpers for selecting the datasets, Spark sessions and job runs used by tests."""

import os

import pytest

from tidegauge.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, configure


def sample_data_dir() -> str:
    """Return the directory of the smallest sample dataset. Only tests that read it require ``TEST_DATA_DIR``."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def constrained_session(spark, max_group_rows: int):
    """Create a session with broadcasting disabled and a per-task group size limit that small groups can exceed."""
    session = configure(spark.newSession())
    session.conf.set(MAX_GROUP_ROWS, str(max_group_rows))
    session.conf.set(MAX_BROADCAST_BYTES, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    return session


def parametrize_jobs(jobs: str | list[str], datasets: str = "sample odd cramped"):
    """Parametrize a test's ``run`` fixture over every combination of job and dataset.

    ``cramped`` uses the ``odd`` (edge case) dataset with groups split into blocks and shuffle joins forced.
    ``unmarked`` uses the same dataset in a session that writes no ``_SUCCESS`` files.
    """
    job_names = jobs.split() if isinstance(jobs, str) else jobs
    return pytest.mark.parametrize(
        ("job", "tables"),
        [(job, name) for job in job_names for name in datasets.split()],
    )
