"""Compute exact token counts for texts of any length.

Texts longer than one chunk are encoded in overlapping chunks with offsets, then spliced at stable
boundaries. See :mod:`vitalpanel.llm.splicing` for why this produces identical tokens.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vitalpanel.llm.encoder import broadcast_encoder
from vitalpanel.llm.splicing import CHUNK_CHARS, OVERLAP_CHARS
from vitalpanel.llm.tasks import map_text_column

COUNTS_SCHEMA = pa.schema(
    {"n_bytes": pa.int64(), "n_tokens": pa.int64(), "n_chunks": pa.int32()}
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    text_col: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``n_chunks`` (the number of spliced chunks).

    Regardless of chunk size, the count matches encoding the full text in one call without adding
    special tokens. Null texts are treated as empty and have zero tokens. All rows are preserved,
    including duplicates. Existing columns with the same names are replaced.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("Chunks and overlaps need at least one character.")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def compute_counts(texts: pa.Array) -> list:
        encoder = get_encoder()
        needs_chunking = pc.greater(pc.utf8_length(texts), chunk_chars)
        n_tokens = np.diff(encoder.encode(pc.if_else(needs_chunking, "", texts))[1])
        n_chunks = np.ones(len(texts), np.int32)
        for row in pc.indices_nonzero(needs_chunking).to_pylist():
            chunks = encoder.in_chunks(texts[row].as_py(), chunk_chars, overlap_chars)
            chunk_sizes = [len(ids) for ids in chunks]
            n_tokens[row], n_chunks[row] = sum(chunk_sizes), len(chunk_sizes)
        return [pc.binary_length(texts), n_tokens, n_chunks]

    return map_text_column(docs, text_col, compute_counts, COUNTS_SCHEMA)
