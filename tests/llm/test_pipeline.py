"""End-to-end pipeline tests and checks of individual jobs against their reference SQL."""

from collections import Counter

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    random_text,
    make_df,
    split_words,
)
from tidegauge.__main__ import main
from tidegauge.llm.__main__ import JOBS
from tidegauge.llm.document_dedup import (
    EXACT_DEDUP_SQL,
    exact_dedup,
    simhash_components,
)
from tidegauge.llm.mixing import MIX_TARGETS_SQL, source_mix
from tidegauge.llm.toxicity import toxicity
from tidegauge.llm.url_filter import URL_VERDICTS_SQL, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EXPECTED_SQL_BY_JOB = {
    exact_dedup: EXACT_DEDUP_SQL,
    url_filter: URL_VERDICTS_SQL,
    source_mix: MIX_TARGETS_SQL,
}


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)
def test_jobs_match_reference_sql(spark, data_dir, job):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = pa.table(conn.sql(EXPECTED_SQL_BY_JOB[job]))
    assert_same_rows(
        job(spark, data_dir).select(*expected.column_names).toArrow(), expected
    )


def test_cli_runs_corpus_job(spark, data_dir, tmp_path):
    main(["exact_dedup", "--input", data_dir, "--output", str(tmp_path)], JOBS)
    result, documents = (
        pd.read_parquet(path)
        for path in (tmp_path / "result", f"{data_dir}/documents.parquet")
    )
    assert sorted(result.doc_id) == sorted(
        documents.doc_id
    ) and 0 < result.kept.sum() < len(result)


def test_each_stage_consumes_previous_stage_output(spark, data_dir, tmp_path):
    pieces = corpus_pipeline.run(spark, data_dir, str(tmp_path)).toPandas()
    documents = pd.read_parquet(f"{data_dir}/documents.parquet")
    clean, exact_deduped, near_deduped, mixed = (
        pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        list(output.columns) == list(documents.columns)
        for output in (clean, exact_deduped, near_deduped, mixed)
    )

    non_toxic = toxicity(spark, data_dir).where("predicted = 0").toPandas()
    assert sorted(clean.doc_id) == sorted(non_toxic.doc_id)
    min_doc_ids = clean.groupby(
        clean.text.str.replace(r"[\x20\x09-\x0D]+", " ", regex=True)
    ).doc_id.min()
    assert sorted(exact_deduped.doc_id) == sorted(min_doc_ids)
    components = simhash_components(
        spark.read.parquet(str(tmp_path / "exact_dedup"))
    ).toPandas()
    assert sorted(near_deduped.doc_id) == sorted(set(components.component_id))
    assert set(mixed.doc_id) < set(near_deduped.doc_id) and len(exact_deduped) < len(
        clean
    ) < len(documents)
    words_before, words_after = (
        sum(len(split_words(text)) for text in output.text)
        for output in (near_deduped, mixed)
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, rel=0.03)
        and mixed.doc_id.value_counts().max() == 2
    )
    assert Counter(pieces.doc_id[pieces.piece == 0]) == Counter(mixed.doc_id)
    assert (
        pd.read_parquet(tmp_path / "best_fit_packing")
        .query("piece == 0")
        .doc_id.tolist()
        == mixed.doc_id.tolist()
    )
    assert pieces.duplicated(["doc_id", "piece", "sequence_id"]).mean() < 0.005


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, data_dir, name, stage):
    rows = [
        (n, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, random_text(1, 100_000)])
    ]
    documents_df = make_df(
        spark, [*rows, *rows, (None, "no id", "en", "web", 5)], SCHEMA
    )
    result_df = stage(spark, documents_df, data_dir)
    assert name == "best_fit_packing" or result_df.columns == documents_df.columns
    assert {(3,), (len(EDGE_CASE_TEXTS),), (None,)} <= set(
        collect_sorted(result_df, "doc_id")
    )
    assert stage(spark, make_df(spark, [], SCHEMA), data_dir).count() == 0
