"""End-to-end CLI tests with Parquet I/O. All pages, URLs and credentials are synthetic."""

from itertools import count

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.made_up import generate_text
from vitalpanel.llm.cli import main
from vitalpanel.llm.queries import COUNTING_TOKENIZER, resolve_tokenizer_path


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the input tables, runs a subcommand and reads its output."""
    paths = (str(tmp_path / f"table-{index}") for index in count())

    def run_command(command: str, *tables: dict | pd.DataFrame) -> pd.DataFrame:
        inputs = [next(paths) for _ in tables]
        output = next(paths)
        for table, path in zip(tables, inputs, strict=True):
            pd.DataFrame(table).to_parquet(path)
        main([*command.split(), *inputs, output])
        return pd.read_parquet(output)

    return run_command


def test_converts_html_pages_to_training_sequences(run):
    clean = generate_text(1, 60)
    leak = generate_text(2, 60)
    message = f"{generate_text(3, 30)} write to"
    articles = [clean, f"{clean} again", leak, f"{message} kim@example.org"]
    htmls = [f"<nav>Home</nav><article><p>{text}</article>" for text in articles]
    docs = run("extract", {"page_id": [1, 2, 3, 4], "html": htmls})
    docs = run("deduplicate --id-col page_id", docs)
    docs = run("redact", run("decontaminate", docs, {"item_id": [1], "text": [leak]}))
    texts = {1: clean, 4: f"{message} [EMAIL]"}
    assert docs.set_index("page_id").text.to_dict() == texts

    path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    ids = {
        page: Tokenizer.from_file(path).encode(text).ids for page, text in texts.items()
    }
    token_counts = run(f"count --tokenizer {path}", docs).set_index("page_id")
    assert token_counts.n_tokens.to_dict() == {page: len(ids[page]) for page in ids}
    [sequence] = run(
        f"pack --tokenizer {path} --id-col page_id --end-id 7", docs
    ).token_ids
    assert np.frombuffer(sequence, "<u4").tolist() == [*ids[1], 7, *ids[4], 7]


def test_url_rules_take_precedence_over_model(run):
    pages = {
        "url": [f"https://{name}" for name in ("a.test/x", "a.test/ads/1", "b.test/")]
    }
    labelled = {"url": ["https://b.test/"], "is_blocked": [True]}
    result = run("urls --allow A.test --block a.test/ads", pages, labelled)
    assert result.verdict.tolist() == ["allow", "block", "block"]
    assert result.rule.dropna().tolist() == ["a.test", "a.test/ads"]


def test_identifies_language(run):
    labelled = {
        "text": [generate_text(1, 99, "aeiklm"), generate_text(2, 99, "oubdgr")],
        "lang": ["one", "two"],
    }
    assert (
        run(
            "languages", {"text": [generate_text(3, 20, "oubdgr")]}, labelled
        ).lang_pred[0]
        == "two"
    )


def test_reports_secret_locations(run):
    docs = {"doc_id": [1], "text": ["token = q8Zr2LmX0pV7"], "file": [".env"]}
    findings = dict.fromkeys(["value", "before", "after", "path"], list("abcdefgh"))
    result = run("secrets --path-col file", docs, findings | {"is_secret": True})
    assert result[["doc_id", "path", "start", "end"]].to_numpy().tolist() == [
        [1, ".env", 8, 20]
    ]


def test_search_returns_nearest_neighbours(run):
    vectors = {"vec_id": [1, 2, 3], "embedding": [[1.0, 0.0], [0.0, 1.0], [0.5, 0.5]]}
    hits = run("search --top 2", vectors, {"vec_id": [9], "embedding": [[0.0, 1.0]]})
    assert hits.sort_values("rank").vec_id.tolist() == [2, 3]


def test_does_not_overwrite_existing_output(run, tmp_path):
    (tmp_path / "table-1").write_text("earlier")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("extract", {"html": ["<p>words"]})
    assert (tmp_path / "table-1").read_text() == "earlier"
