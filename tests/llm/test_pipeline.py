"""End-to-end pipeline tests on the sample corpus, with a few synthetic rows injected."""

import inspect
from collections import Counter
from threading import Event, Thread

import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.made_up import make_edge_case_rows, with_conflicting_columns
from tests.support import assert_rows_equal
from tests.test_executor_loss import lose_executor_data
from vitalpanel.llm import queries
from vitalpanel.sources.tables import create_small_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
QUERIES = [
    function
    for function in vars(queries).values()
    if inspect.isfunction(function)
    and "data_dir" in inspect.signature(function).parameters
    if function is not queries.read_table
]


@pytest.fixture(scope="module")
def empty_corpus(small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for table in ("documents", "pages", "embeddings", "benchmark"):
        empty_table = pq.read_table(f"{small_data}/{table}.parquet")[:0]
        pq.write_table(empty_table, data_dir / f"{table}.parquet")
    return str(data_dir)


def test_every_stage_takes_effect(spark, medium_data, documents, tmp_path):
    benchmark_text = pd.read_parquet(f"{medium_data}/benchmark.parquet").text[0]
    first, second, third = (
        " ".join(text.split()[::-1]) for text in documents.text[[0, 8, 20]]
    )
    injected_rows = [
        (5001, first),
        (5002, f"{first} and one more line"),
        (5003, f"{second}\n{benchmark_text}"),
        (5004, f"{third} write to someone@example.org"),
        (5005, "404 - 500 - 302"),
        *make_edge_case_rows(),
    ]
    rows = [
        *documents[:300].itertuples(index=False),
        *((*row, None, None, None) for row in injected_rows),
    ]
    docs_df = input_df = with_conflicting_columns(
        create_small_table(spark, rows, SCHEMA)
    )
    input_ids = [doc_id for doc_id, _ in injected_rows]
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, medium_data).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == input_df.dtypes
        output_ids = [row.doc_id for row in docs_df.where("source IS NULL").collect()]
        dropped_ids[name], input_ids = (
            Counter(input_ids) - Counter(output_ids),
            output_ids,
        )
    assert {name: set(ids) for name, ids in dropped_ids.items()} == {
        "language_id": {5005, -(2**63), -2, -1},
        "near_dedup": {5002, -7},
        "decontamination": {5003},
        "pii": set(),
    }
    [redacted] = docs_df.where("doc_id = 5004").collect()
    assert redacted.text.endswith("write to [EMAIL]") and redacted.n_chars == len(
        redacted.text
    )
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, medium_data)
    assert_rows_equal(
        chunks_df.where("piece = 0").select("doc_id"),
        docs_df.select("doc_id").collect(),
    )


def test_recovers_from_interruption_and_executor_loss(
    spark, small_data, tmp_path, stop_at_commit
):
    expected = corpus_pipeline.run(spark, small_data).collect()
    assert 150 < len({row.doc_id for row in expected}) < 200
    finished = Event()

    def inject_executor_loss() -> None:
        while not finished.wait(4):
            lose_executor_data(spark, finished)

    fault_injector = Thread(target=inject_executor_loss)
    fault_injector.start()
    try:
        with stop_at_commit(3):
            corpus_pipeline.run(spark, small_data, str(tmp_path))
        assert_rows_equal(
            corpus_pipeline.run(spark, small_data, str(tmp_path)), expected
        )
    finally:
        finished.set()
        fault_injector.join()
    assert len(list(tmp_path.glob("*/*/near_dedup"))) == 1


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
