"""Encode text to token IDs with a ``tokenizers`` JSON file, caching the IDs of each distinct word."""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from vitalpanel.llm.arrays import to_binary_array, to_bytes_and_offsets
from vitalpanel.llm.memo import MemoCache
from vitalpanel.llm.splicing import CHUNK_CHARS, OVERLAP_CHARS, encode_in_chunks
from vitalpanel.sources.folders import resolve_hadoop_path

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 48 * 2**20
WORDS_PER_CALL = 256

# Tokenizer steps known never to read across the boundaries from `_find_word_boundaries`.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLIT_CONFIG = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
WORDWISE_PRE_TOKENIZERS = [
    [{**BYTE_LEVEL, "use_regex": True}],
    [WORD_SPLIT_CONFIG, {**BYTE_LEVEL, "use_regex": False}],
]
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


class Encoder:
    """Produces the same IDs as ``tokenizers``, without adding special tokens, truncating or padding.

    If the tokenizer config shows that words are encoded independently, texts are split into words
    and only cache misses are tokenized. Any other tokenizer receives whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ids_of = MemoCache(self._packed_ids, MAX_CACHE_BYTES)
        config = json.loads(definition)
        self.is_wordwise = _is_wordwise(config)
        self._specials = [token["content"] for token in config["added_tokens"]]

    def in_chunks(
        self,
        text: str,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
    ) -> Iterator[list[int]]:
        """Yield the token IDs of a text of any length, spliced from overlapping chunks."""
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        max_special_token_chars = max(map(len, self._specials), default=0)
        return encode_in_chunks(
            encode, text, chunk_chars, overlap_chars, max_special_token_chars
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offsets into them."""
        data, text_offsets = to_bytes_and_offsets(texts)
        word_offsets = (
            _find_word_boundaries(data, text_offsets)
            if self.is_wordwise
            else np.unique(text_offsets)
        )
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = to_bytes_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        serialized_ids = []
        for batch in batched(texts, WORDS_PER_CALL):
            # Long words are chunked separately: in a script without spaces, a book may be one word.
            short_words = [word if len(word) <= CHUNK_CHARS else "" for word in batch]
            encodings = self._tokenizer.encode_batch_fast(
                short_words, add_special_tokens=False
            )
            serialized_ids += [
                (
                    _serialize_token_ids(encoding.ids)
                    if is_short
                    else b"".join(map(_serialize_token_ids, self.in_chunks(word)))
                )
                for word, is_short, encoding in zip(
                    batch, short_words, encodings, strict=True
                )
            ]
        return pa.array(serialized_ids, pa.large_binary())


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Read and broadcast a tokenizer file, returning a function that tasks call to get an encoder.

    A path without a URI scheme is read from the submitting machine's local filesystem. Only the
    file content is broadcast, so the broadcast size does not depend on the data.
    """
    if "://" in tokenizer_path:
        filesystem, path = resolve_hadoop_path(spark, tokenizer_path)
        stream = filesystem.open(path)
        try:
            content = bytes(stream.readAllBytes())
        finally:
            stream.close()
    else:
        with open(tokenizer_path, "rb") as file:
            content = file.read()
    definition = spark.sparkContext.broadcast(content.decode())
    return lambda: _get_encoder(definition.value)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _serialize_token_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _is_wordwise(config: dict) -> bool:
    def get_steps(component: dict | None, sequence_key: str) -> list[dict]:
        return [] if component is None else component.get(sequence_key, [component])

    return (
        get_steps(config["pre_tokenizer"], "pretokenizers") in WORDWISE_PRE_TOKENIZERS
        and all(
            step in WORDWISE_NORMALIZERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s,.]", token["content"])
            for token in config["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits occur at text boundaries, before each run of spaces or newlines, and between a lowercase
    ASCII letter and a comma or period.
    """
    previous, current = data[:-1], data[1:]
    follows_non_space = previous > ord(" ")
    # In UTF-8, all non-ASCII whitespace starts with byte C2 or E1 to E3.
    follows_non_space[1:] &= data[:-2] != 0xC2
    follows_non_space[2:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    follows_letter = (previous >= ord("a")) & (previous <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = follows_non_space & (
        (current == ord(" ")) | (current == ord("\n"))
    )
    is_boundary[1:-1] |= follows_letter & (
        (current == ord(",")) | (current == ord("."))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
