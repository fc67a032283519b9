"""Shared fixtures: the Spark session, input datasets, and one cached run per job and dataset."""

import inspect
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest

from tests.cases import constrained_session, sample_data_dir
from tests.comparison import run_sql
from tests.odd_tables import write_edge_case_tables, write_tables
from tidegauge.plans.catalog import JOBS
from tidegauge.plans.expected import expected_sql
from tidegauge.session import build_session, configure
from tidegauge.sources.tables import SCHEMAS

# On small test tables, runtime is dominated by code compilation and task startup.
SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "2",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark):
    return constrained_session(spark, 12)


@pytest.fixture(scope="session")
def unmarked(spark):
    """Return a session with ``_SUCCESS`` marker files disabled, as they are on some clusters."""
    session = configure(spark.newSession())
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    return session


@dataclass
class JobRun:
    """A job's result table and its input and output directories."""

    table: pa.Table
    data_dir: str
    output: Path

    @property
    def rows(self) -> pd.DataFrame:
        df = self.table.to_pandas()
        return df.assign(
            **{
                name: df[name].dt.tz_localize(None)
                for name in df.select_dtypes("datetimetz")
            }
        )

    def sql(self, statement: str) -> pd.DataFrame:
        return run_sql(statement, self.data_dir).to_pandas()

    def expected(self, name: str) -> pd.DataFrame:
        return self.sql(expected_sql(name))

    def written(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(self.output / name)


@pytest.fixture(scope="session", autouse=True)
def job_runs(request, spark, unmarked, tmp_path_factory):
    """Submit all job runs required by the selected tests. Small jobs mostly wait, so they run concurrently."""
    edge_case_dir = write_edge_case_tables(tmp_path_factory.mktemp("odd"))
    datasets = {
        "odd": (spark, edge_case_dir),
        "cramped": (constrained_session(spark, 600), edge_case_dir),
        "unmarked": (unmarked, edge_case_dir),
        "empty": (
            spark,
            write_tables(
                tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
            ),
        ),
    }

    def run_job(job: str, tables: str, output_dir: Path) -> JobRun:
        session, data_dir = (
            (spark, sample_data_dir()) if tables == "sample" else datasets[tables]
        )
        kwargs = (
            {"output_dir": str(output_dir)}
            if "output_dir" in inspect.signature(JOBS[job]).parameters
            else {}
        )
        return JobRun(
            JOBS[job](session, data_dir, **kwargs).toArrow(), data_dir, output_dir
        )

    test_params = [
        item.callspec.params
        for item in request.session.items
        if "run" in item.fixturenames
    ]
    run_keys = dict.fromkeys(
        (params["job"], params["tables"]) for params in test_params
    )
    pool = ThreadPoolExecutor(6)
    futures = {
        key: pool.submit(run_job, *key, tmp_path_factory.mktemp("output"))
        for key in run_keys
    }
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(job_runs, job, tables) -> JobRun:
    """Return the completed run for a test's ``job`` and ``tables`` parameters."""
    return job_runs[job, tables].result()


@pytest.fixture
def monkeypatch(job_runs, monkeypatch):
    """Wait for background jobs to finish so that patches cannot affect them."""
    wait(job_runs.values())
    return monkeypatch
