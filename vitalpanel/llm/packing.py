"""Best-fit-decreasing packing of tokenised documents into training sequences.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). :func:`tokenize_and_chunk` produces chunks, :func:`pack_chunks` assigns them to
sequences, and :func:`assemble_sequences` builds the sequences. Chunks can be packed without their
token ids, which keeps the shuffle small.
"""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from vitalpanel.llm.arrays import to_binary_array, lengths_to_offsets, ranges
from vitalpanel.llm.columns import select_id_and_text
from vitalpanel.llm.encoder import TOKEN_ID_DTYPE, broadcast_encoder
from vitalpanel.llm.tasks import map_batches, map_groups, slice_by_bytes
from vitalpanel.operators.lookup import broadcast_if_small
from vitalpanel.sources.scratch import checkpoint_with_size

SEQUENCE_CAPACITY = 2048
CHUNKS_PER_SHARD = 65_536

CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
    }
)
PLACEMENT_SCHEMA = pa.schema({"sequence_id": pa.int64(), "offset": pa.int64()})


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split into chunks of ``capacity`` tokens.

    The last chunk may be shorter. Each row has ``doc_id``, ``piece`` (zero-based chunk index),
    ``start`` (token offset in the document), ``length`` and ``token_ids`` as little-endian uint32.
    A null or empty text yields one chunk containing only ``end_id``. Rows with a null or duplicate
    id are chunked like any other. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[list]:
        for rows in slice_by_bytes(batch["text"]):
            ids, doc_offsets = get_encoder().encode(batch["text"][rows])
            doc_lengths = np.diff(doc_offsets) + 1
            chunk_counts = (doc_lengths + capacity - 1) // capacity
            doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            chunk_idx = ranges(np.zeros_like(chunk_counts), chunk_counts)
            lengths = np.minimum(doc_lengths[doc_idx] - chunk_idx * capacity, capacity)
            ids_with_eos = np.insert(ids, doc_offsets[1:], end_id)
            token_ids = to_binary_array(
                ids_with_eos, lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
            )
            doc_ids = batch["doc_id"][rows].take(doc_idx)
            yield [doc_ids, chunk_idx, chunk_idx * capacity, lengths, token_ids]

    return map_batches(
        select_id_and_text(docs, id_col, text_col), chunk_batch, CHUNK_SCHEMA
    )


def pack_chunks(
    chunks: DataFrame,
    *,
    capacity: int = SEQUENCE_CAPACITY,
    pieces_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Add or replace each chunk's ``sequence_id`` and its ``offset`` within that sequence.

    ``chunks`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Chunks are
    hash-partitioned into shards of about ``pieces_per_shard``, which share the same length
    distribution and are packed independently. Ties in length are broken by ``doc_id`` and
    ``piece``, so the result does not depend on the input partitioning, unless duplicate ids skew a
    shard enough that it has to be redistributed.
    """
    input_df = chunks.drop(*PLACEMENT_SCHEMA.names)
    sort_keys = {"length": "descending", "doc_id": "ascending", "piece": "ascending"}
    # Rename passthrough columns by position, since their original names are arbitrary.
    safe_names = [
        name if name in sort_keys else f"_{i}"
        for i, name in enumerate(input_df.columns)
    ]
    checkpoint = checkpoint_with_size(input_df.toDF(*safe_names))
    n_shards = max(1, ceil(checkpoint.row_count / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> list:
        shard = shard.sort_by(list(sort_keys.items()))
        bin_ids, offsets = np.array(
            list(pack_best_fit(shard["length"].to_pylist(), capacity))
        ).T
        sequence_ids = bin_ids * n_shards + shard["_shard"][0].as_py()
        return [*shard.drop_columns("_shard").columns, sequence_ids, offsets]

    sharded = _with_shard(checkpoint.frame, n_shards, max_pieces=2 * pieces_per_shard)
    schema = pa.schema([*to_arrow_schema(checkpoint.frame.schema), *PLACEMENT_SCHEMA])
    return map_groups(sharded, ["_shard"], pack_shard, schema).toDF(
        *input_df.columns, *PLACEMENT_SCHEMA.names
    )


def _with_shard(chunks: DataFrame, n_shards: int, max_pieces: int) -> DataFrame:
    """Add ``_shard`` by hashing the chunk key, or the checkpointed row position in skewed shards."""
    shard_by_key = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(n_shards))
    sharded = chunks.withColumn("_shard", shard_by_key)
    if n_shards == 1:
        return sharded
    skewed_shards = checkpoint_with_size(
        sharded.groupBy("_shard").count().where(F.col("count") > max_pieces)
    )
    if not skewed_shards.row_count:
        return sharded
    shard_by_position = F.pmod(F.xxhash64("place"), F.lit(n_shards))
    return (
        sharded.withColumn("place", F.monotonically_increasing_id())
        .join(broadcast_if_small(skewed_shards), "_shard", "left")
        .withColumn("_shard", F.nvl2("count", shard_by_position, "_shard"))
        .drop("place", "count")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Build one row per sequence with ``token_ids``, ``length``, ``doc_ids`` and their ``offsets``.

    ``packed_chunks`` is the output of :func:`pack_chunks` and must include ``token_ids``. Group
    size is bounded by the sequence capacity.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            F.expr("aggregate(parts.token_ids, X'', (a, b) -> concat(a, b))").alias(
                "token_ids"
            ),
            "length",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def pack_best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each length to its best-fit bin, yielding the bin id and the offset within it."""
    open_bins, n_bins = OpenBins(capacity), 0
    for length in lengths:
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"A piece of length {length} fits no sequence of {capacity}."
            )
        if best_fit := open_bins.take_tightest(length):
            bin_id, remaining = best_fit
        else:
            bin_id = n_bins
            remaining = capacity
            n_bins = n_bins + 1
        if remaining > length:
            open_bins.add(bin_id, remaining - length)
        yield bin_id, capacity - remaining


class OpenBins:
    """A segment tree over remaining capacities, with insertion and removal in O(log capacity).

    A leaf holds its capacity if some bin has exactly that much remaining, and 0 otherwise. Each
    internal node holds the maximum of its two children.
    """

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._bins_with: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, remaining: int) -> None:
        self._bins_with[remaining].append(bin_id)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin and return its id and remaining capacity, or None if none fits."""
        tree, node = self._most_room, 1
        if tree[node] < length:
            return None
        while node < self._first_leaf:
            node = 2 * node if tree[2 * node] >= length else 2 * node + 1
        remaining = node - self._first_leaf
        bin_id = self._bins_with[remaining].pop()
        if not self._bins_with[remaining]:
            self._set_leaf(remaining, 0)
        return bin_id, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        tree = self._most_room
        node = self._first_leaf + remaining
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2
