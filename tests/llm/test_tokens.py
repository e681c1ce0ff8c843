"""Check token counting and packing against full-text encoding by the tokenizers library."""

import json
import zlib
from functools import cache
from itertools import chain
from math import ceil
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import create_docs_df, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal
from vitalpanel.llm import memo, packing, queries
from vitalpanel.llm.encoder import Encoder
from vitalpanel.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    resolve_tokenizer_path,
)
from vitalpanel.llm.token_counts import count_tokens
from vitalpanel.llm.words import hashes_of

TOKENIZERS = [COUNTING_TOKENIZER, PACKING_TOKENIZER]
TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u3000\0,.'!7sΣİé猫😀\u0301",
    *[
        " ",
        " ",
        "the",
        "'ll",
        "Tion",
        "aaaaaaaa",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|end",
    ],
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=0, max_size=150).map("".join)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(resolve_tokenizer_path(name)).read_text())


def get_reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, max_size=4))
def test_per_word_encoding_matches_reference(name, texts):
    assert encoder(name).is_wordwise
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets)[1:-1]]
    assert actual == [get_reference_token_ids(name, text) for text in texts]


@given(st.lists(st.sets(st.text("ab", min_size=1, max_size=5)), max_size=12))
def test_memo_cache_handles_hash_collisions_and_eviction(key_batches):
    with patch.object(memo, "hashes_of", lambda keys: hashes_of(keys) % 7):
        cached_repeat = memo.MemoCache(
            lambda keys: pc.binary_repeat(keys, 2), max_bytes=400
        )
        for keys in map(sorted, key_batches):
            actual = cached_repeat(pa.array(keys, pa.large_binary()))
            assert actual.to_pylist() == [2 * key.encode() for key in keys]


def test_unknown_tokenizer_config_falls_back_to_full_text_encoding():
    config = json.loads(Path(resolve_tokenizer_path(COUNTING_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    custom_encoder = Encoder(json.dumps(config))
    text = "one, two\nthree."
    assert custom_encoder.encode(pa.array([text]))[
        0
    ].tolist() == get_reference_token_ids(COUNTING_TOKENIZER, f" {text}")


@pytest.mark.parametrize("name", TOKENIZERS)
@pytest.mark.parametrize(("chunk", "overlap"), [(1, 1), (50, 3), (60, 45), (200, 64)])
def test_chunked_encoding_matches_reference(name, chunk, overlap):
    rng = np.random.default_rng(chunk)
    for _ in range(25):
        indices = np.repeat(
            rng.integers(len(TEXT_FRAGMENTS), size=300), rng.zipf(2.5, 300).clip(max=90)
        )
        text = "".join(TEXT_FRAGMENTS[i] for i in indices)
        token_chunks = list(encoder(name).in_chunks(text, chunk, overlap))
        assert len(token_chunks) > 1
        assert list(chain(*token_chunks)) == get_reference_token_ids(name, text)


@pytest.mark.parametrize("run", ["ab", " ", "7", "\n", "!?", "猫"])
def test_overlap_is_widened_when_it_has_no_boundary(run):
    text = f"{generate_text(1, 100)} {run * 5001} {generate_text(2, 2000)}"
    token_chunks = list(encoder(COUNTING_TOKENIZER).in_chunks(text, 500, 60))
    assert 2 < len(token_chunks) < len(text) / 500
    assert list(chain(*token_chunks)) == get_reference_token_ids(
        COUNTING_TOKENIZER, text
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encodes_long_text_without_spaces(name):
    text = "猫が好きです。犬も、鳥も。" * 12_000
    assert encoder(name).encode(pa.array([text]))[
        0
    ].tolist() == get_reference_token_ids(name, text)


def test_counts_tokens_in_sample_corpus(spark, medium_data, documents):
    expected = [
        (
            doc_id,
            len(text.encode()),
            count := len(get_reference_token_ids(COUNTING_TOKENIZER, text)),
            count > 1024,
        )
        for doc_id, text in documents.text.items()
    ]
    assert_rows_equal(
        queries.token_counts(spark, medium_data).drop("n_chunks"), expected
    )


def test_counts_tokens_in_edge_case_rows(spark):
    tokenizer_uri = Path(resolve_tokenizer_path(COUNTING_TOKENIZER)).as_uri()
    counts_df = count_tokens(
        create_docs_df(spark, make_edge_case_rows()), tokenizer_uri
    )
    expected = [
        (
            doc_id,
            len(get_reference_token_ids(COUNTING_TOKENIZER, text)),
            ceil(len(text or " ") / 65_536),
            "extra",
        )
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens", "n_chunks", "`a.b`"), expected
    )


@given(st.data(), st.integers(1, 70))
def test_best_fit_selects_tightest_bin(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity)))
    free_space = []
    for length, (bin_id, offset) in zip(
        lengths, packing.pack_best_fit(lengths, capacity), strict=True
    ):
        if max(free_space, default=0) < length:
            free_space.append(capacity)
        assert (
            free_space[bin_id]
            == capacity - offset
            == min(free for free in free_space if free >= length)
        )
        free_space[bin_id] -= length


def test_packs_sample_corpus(spark, medium_data, documents):
    packed_pdf = queries.packed_pieces(spark, medium_data).toPandas()
    expected = []
    for doc_id, text in documents.text.items():
        ids = np.array([*get_reference_token_ids(PACKING_TOKENIZER, text), 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.append((doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)))
    assert_rows_equal(packed_pdf.iloc[:, :5].itertuples(index=False), expected)
    sorted_pdf = packed_pdf.sort_values("offset")
    end_offsets = sorted_pdf.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == sorted_pdf.offset + sorted_pdf.length
    ).all() and end_offsets.max() == 2048
    assert packed_pdf.sequence_id.nunique() <= ceil(packed_pdf.length.sum() / 2048) + 1


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [
        *make_edge_case_rows(5000),
        *((i, generate_text(i, i % 40)) for i in range(600)),
    ]
    docs_df = create_docs_df(spark, rows)
    chunks_df = packing.tokenize_and_chunk(
        docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), capacity=64
    )
    conflicting_df = chunks_df.selectExpr(
        "*", "'x' AS offset", "'x' AS _shard", "'x' AS note"
    )
    packed_df, repacked_df = (
        packing.pack_chunks(df, capacity=64, pieces_per_shard=300)
        for df in (conflicting_df, conflicting_df.repartition(5))
    )
    assert_rows_equal(packed_df, repacked_df.collect())
    sequences = packing.assemble_sequences(packed_df).collect()
    actual = [
        (doc_id, *ids.tolist())
        for row in sequences
        for doc_id, ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.token_ids, "<u4"), row.offsets[1:]),
            strict=True,
        )
    ]
    tokenized_docs = [
        (doc_id, [*get_reference_token_ids(PACKING_TOKENIZER, text), 0])
        for doc_id, text in rows
    ]
    assert_rows_equal(
        actual,
        [
            (doc_id, *ids[i : i + 64])
            for doc_id, ids in tokenized_docs
            for i in range(0, len(ids), 64)
        ],
    )
    assert sum(row.length for row in sequences) > 0.96 * 64 * len(sequences)


def test_skewed_doc_ids_are_distributed_across_shards(spark):
    chunks_df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "0 AS piece",
        "16L AS length",
        "'x' AS `a.b`",
    )
    packed_pdf = packing.pack_chunks(
        chunks_df, capacity=64, pieces_per_shard=300
    ).toPandas()
    assert list(packed_pdf) == [*chunks_df.columns, "sequence_id", "offset"]
    assert len(packed_pdf) == 6000 and packed_pdf.doc_id.isna().sum() == 2000
    assert not packed_pdf.duplicated(["sequence_id", "offset"]).any()
    assert (packed_pdf.sequence_id % 20).value_counts().max() <= 600
