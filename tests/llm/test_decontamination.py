"""Test block-max WAND against exhaustive scoring, and leak detection on synthetic documents."""

import re

import numpy as np
import pandas as pd
import pytest

from tests.llm.made_up import create_docs_df, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal
from vitalpanel.llm import wand
from vitalpanel.llm.decontamination import drop_contaminated, find_leaks, split_items
from vitalpanel.llm.queries import contaminated_documents
from vitalpanel.sources.tables import create_small_table

QUESTION = generate_text(11, 30)
ANSWER = generate_text(12, 10)
ESSAY = generate_text(13, 700)
ITEM_SCHEMA = "item_id bigint, question string, answer string"
ITEMS = [
    *[(1, QUESTION, ANSWER)] * 2,
    (2, ESSAY, "42"),
    (3, "Which moon is made of cheese?", "None"),
    (None, generate_text(14, 20), None),
    (5, "a row", ""),
    (6, None, None),
]


def embed_in_filler_text(text: str, words_before: int = 300) -> str:
    return f"{generate_text(20, words_before)} {text} {generate_text(21, 300)}"


@pytest.fixture(scope="module")
def items(spark):
    return create_small_table(spark, ITEMS, ITEM_SCHEMA)


def build_random_index(seed: int) -> tuple[np.ndarray, wand.InvertedIndex]:
    rng = np.random.default_rng(seed)
    weights = rng.random((12, 2000)) ** 40 + 0.01
    weights *= rng.random(weights.shape) < np.geomspace(0.9, 0.01, 12)[:, None]
    terms, entries = np.nonzero(weights)
    return weights, wand.InvertedIndex.of(
        terms.astype(np.uint64), entries, weights[terms, entries]
    )


@pytest.mark.parametrize("threshold", [0.005, 0.3, 0.9, 1.4, 20])
@pytest.mark.parametrize("lists", [[], [0], [11, 2, 7], range(12)])
def test_wand_matches_exhaustive_scoring(threshold, lists):
    weights, index = build_random_index(len(lists))
    scores = enumerate(weights[list(lists)].sum(axis=0))
    expected = {entry: score for entry, score in scores if score >= threshold}
    assert dict(index.search(lists, threshold)) == pytest.approx(expected)


def test_block_max_pruning_skips_most_postings(monkeypatch):
    weights, index = build_random_index(0)
    reads, getter = [], wand._Cursor.weight.fget
    monkeypatch.setattr(
        wand._Cursor,
        "weight",
        property(lambda cursor: reads.append(cursor) or getter(cursor)),
    )
    assert list(index.search([0, 1], 1.7)) == []
    assert len(reads) < np.count_nonzero(weights[:2]) / 4


def test_finds_leaks_in_sample_corpus(spark, medium_data, documents):
    def normalise(text: str) -> str:
        return f" {' '.join(re.findall(r'\w+', text.lower()))} "

    benchmark = pd.read_parquet(f"{medium_data}/benchmark.parquet").set_index("item_id")
    texts = documents.text.map(normalise)
    item_texts = benchmark.text.map(normalise)
    expected = [
        (d, i)
        for d, text in texts.items()
        for i, item in item_texts.items()
        if item in text
    ]
    assert expected
    assert_rows_equal(
        contaminated_documents(spark, medium_data).select("doc_id", "item_id"), expected
    )


def test_finds_injected_leaks_regardless_of_shard_count(spark, items):
    reworded = " ".join(w if n % 10 else "x" for n, w in enumerate(QUESTION.split(), 1))
    cases = [
        (embed_in_filler_text(f"{QUESTION}\n{ANSWER}"), (1, 1.0, 1.0)),
        (
            embed_in_filler_text(f"{QUESTION} {ANSWER}".upper().replace(" ", "!! | ")),
            (1, 1.0, 1.0),
        ),
        (embed_in_filler_text(f"Q: {QUESTION} Think hard. A: {ANSWER}"), (1, 1.0, 1.0)),
        (embed_in_filler_text(f"{reworded} {ANSWER}"), (1, 0.9, 1.0)),
        (embed_in_filler_text(QUESTION), (1, 1.0, 0.0)),
        (embed_in_filler_text(f"{ESSAY} 42"), (2, 1.0, 1.0)),
        ("which moon is made of cheese? none.", (3, 1.0, 1.0)),
        (embed_in_filler_text(generate_text(14, 20), 100_000), (None, 1.0, None)),
        (embed_in_filler_text(" ".join(QUESTION.split()[:12])), None),
        (embed_in_filler_text(" ".join(sorted(QUESTION.split()))), None),
        (embed_in_filler_text("the ring is made of cheese"), None),
    ]
    docs = create_docs_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    leaks = find_leaks(docs, items)
    assert_rows_equal(
        leaks.drop("score"), [(n, *leak) for n, (_, leak) in enumerate(cases) if leak]
    )
    assert_rows_equal(find_leaks(docs, items, index_words=300), leaks.collect())


def test_exact_match_gets_full_score_at_every_offset(spark, items):
    docs = create_docs_df(
        spark, [(n, f"{generate_text(20, n)} {QUESTION} {ANSWER}") for n in range(200)]
    )
    assert_rows_equal(
        find_leaks(docs, items).select("doc_id", "score"),
        [(n, 1.0) for n in range(200)],
    )


def test_longer_partial_question_match_does_not_mask_leaked_answer(spark):
    question = generate_text(15, 40)
    answer = generate_text(16, 14)
    items = create_small_table(spark, [(1, question, answer)], ITEM_SCHEMA)
    quotation = " ".join(question.split()[:19])
    docs = create_docs_df(
        spark,
        [
            (0, embed_in_filler_text(quotation)),
            (1, f"{embed_in_filler_text(quotation)} {answer}"),
        ],
    )
    assert_rows_equal(find_leaks(docs, items).drop("score"), [(1, 1, 0.0, 1.0)])


def test_splits_item_text_into_question_and_answer(spark):
    qa_pairs = [
        ("Why? Pick one.\n", "Answer: B"),
        ("Who wrote it?", " Nobody. Really."),
        ("One. Two.", " Three."),
        ("Just one sentence.", ""),
        ("", ""),
    ]
    benchmark = create_small_table(
        spark, [(q + a or None,) for q, a in qa_pairs], "text string"
    )
    assert_rows_equal(split_items(benchmark).select("question", "answer"), qa_pairs)


def test_handles_edge_case_rows(spark, items):
    contaminated_rows = [(None, QUESTION), (-7, QUESTION), (-7, QUESTION)]
    docs = create_docs_df(spark, make_edge_case_rows() + contaminated_rows)
    assert_rows_equal(
        drop_contaminated(docs, items),
        create_docs_df(spark, make_edge_case_rows()).collect(),
    )
    assert find_leaks(docs, items.limit(0)).isEmpty()
