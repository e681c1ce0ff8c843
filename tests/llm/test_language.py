"""Test language identification on held-out data and against a reference Viterbi decoder."""

import zlib
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.made_up import create_docs_df, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal
from vitalpanel.llm import viterbi
from vitalpanel.llm.language import (
    LanguageModel,
    identify_languages,
    filter_identified_languages,
)
from vitalpanel.llm.queries import document_languages
from vitalpanel.sources.tables import create_small_table

# Synthetic languages: two share the Latin script, and one uses Cyrillic.
ALPHABETS = {"north": "aeiklmnst", "south": "aeoubdgrz", "east": "абвгдежзи"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 200, letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(9)
    ]
    rows += [(None, "north"), (generate_text(0, 5000, ALPHABETS["north"]), None)]
    return LanguageModel.fit(
        create_small_table(spark, rows, "text string, lang string")
    )


@pytest.mark.parametrize("penalty", [0, 3, 40, 10_000])
def test_vectorised_viterbi_finds_optimal_path(monkeypatch, penalty):
    monkeypatch.setattr(viterbi, "LANE_STEPS", 4)
    scores = np.random.default_rng(penalty).integers(-9, 1, (400, 3), np.int32)
    bounds = np.array([0, 0, 1, 8, 8, 130, 400, 400])
    starts, labels = viterbi.decode_spans(scores, bounds, penalty)
    path = np.repeat(labels, np.diff([*starts, 400]))
    for start, stop in pairwise(bounds):
        best = np.zeros(3)
        for row in scores[start:stop]:
            best = np.maximum(best, best.max() - penalty) + row
        switches = np.count_nonzero(np.diff(path[start:stop]))
        assert (
            scores[range(start, stop), path[start:stop]].sum() - penalty * switches
            == best.max()
        )


def test_held_out_accuracy(spark, medium_data, documents):
    result = (
        document_languages(spark, medium_data)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in sorted(documents.index)
    ]
    assert (result.lang_pred == documents.lang.sort_index())[
        result.held_out
    ].mean() > 0.98
    assert result.score.between(0, 1).all()


def test_held_out_labels_do_not_leak_into_training(spark, documents, tmp_path):
    is_held_out = [zlib.crc32(b"%d" % n) % 5 == 0 for n in documents.index]
    relabelled = documents.assign(lang=documents.lang.mask(is_held_out, "leak"))
    relabelled.to_parquet(tmp_path / "documents.parquet", index=False)
    assert (
        document_languages(spark, str(tmp_path)).where("lang_pred = 'leak'").isEmpty()
    )


def test_segments_mixed_language_text_into_spans(spark, model):
    span_specs = [("north", 60), ("south", 20), ("east", 1), ("north", 30)]
    parts = [
        generate_text(100 + n, n_words, ALPHABETS[lang])
        for n, (lang, n_words) in enumerate(span_specs)
    ]
    text = "😀 12. " + "! ".join(parts).upper()
    [result] = identify_languages(create_docs_df(spark, [(1, text)]), model).collect()
    spans = [
        (text[span.start : span.end].lower(), span.lang) for span in result.lang_spans
    ]
    assert spans == [
        (part, lang) for part, (lang, _) in zip(parts, span_specs, strict=True)
    ]
    letter_counts = [len(part.replace(" ", "")) for part in parts]
    assert result.lang_pred == "north"
    assert result.score == pytest.approx(
        (letter_counts[0] + letter_counts[3]) / sum(letter_counts)
    )


def test_single_foreign_word_in_same_script_does_not_split_span(spark, model):
    text = f"{generate_text(50, 20, ALPHABETS['north'])} bodgruzod {generate_text(51, 20, ALPHABETS['north'])}"
    [result] = identify_languages(create_docs_df(spark, [(1, text)]), model).collect()
    assert_rows_equal(result.lang_spans, [(0, len(text), "north")])


def test_handles_edge_case_rows(spark, model):
    docs = create_docs_df(
        spark, [*make_edge_case_rows(), (5, "1234 !?"), (6, "ελληνικά μόνο")]
    )
    rows_by_id = {row.doc_id: row for row in identify_languages(docs, model).collect()}
    ids_without_letters = {-(2**63), -2, -1, 5}
    assert {
        n for n, row in rows_by_id.items() if row.lang_pred == "und"
    } == ids_without_letters
    assert {n for n, row in rows_by_id.items() if row.score == 0} == {
        *ids_without_letters,
        6,
    }
    assert rows_by_id[2**63 - 1].lang_spans[-1].end == len(rows_by_id[2**63 - 1].text)
    expected = [
        row for row in docs.collect() if row.doc_id not in {*ids_without_letters, 6}
    ]
    assert_rows_equal(filter_identified_languages(docs, model), expected)


def test_model_without_labels_predicts_undetermined_and_keeps_prose(spark):
    docs = create_small_table(
        spark, [("words", None), ("42", None)], "text string, lang string"
    )
    model = LanguageModel.fit(docs)
    assert_rows_equal(
        identify_languages(docs, model).select("lang_pred", "score"), [("und", 0.0)] * 2
    )
    assert_rows_equal(filter_identified_languages(docs, model), [("words", None)])
