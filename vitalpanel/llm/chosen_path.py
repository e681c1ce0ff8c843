"""Candidate generation for a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set has a signature of MinHash tokens. The root of a tree holds all sets. An oversized node
selects one signature position by hashing its path and splits on the tokens at that position. A
small node compares all its members using one-bit sketches. Enough independent trees are built for
a pair at the threshold to collide in at least one of them with the target probability.

A set's path depends only on the set, so it is precomputed. A single sort by path then makes every
node of every tree a contiguous range of rows, which avoids a shuffle per level. The sort breaks
ties by hash, so a skewed node is spread over as many tasks as needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.llm.arrays import (
    GOLDEN_GAMMA,
    binary_to_matrix,
    mix64,
    matrix_to_binary,
)
from vitalpanel.llm.tasks import map_batches, map_groups
from vitalpanel.llm.words import HashSequences
from vitalpanel.operators.lookup import join_lookup
from vitalpanel.sources.scratch import checkpoint_with_size

NUM_TOKENS = 256
TREE_BYTES = 2
SKETCH_FALSE_NEGATIVE_RATE = 1e-6
DENSE_CLUSTER_NEIGHBOURS = 2
BLOCK_ROWS, BLOCK_SHINGLES = 256, 500_000

# Each row is a candidate pair with its sketch Hamming distance. A null ``other_id`` marks a member of
# an unresolved node; in a dense node, its ``distance`` is measured from the majority sketch.
SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "other_id": pa.int64(),
        "distance": pa.int32(),
        "path": pa.binary(),
        "n_shingles": pa.int64(),
        "sketch": pa.binary(),
    }
)
MEMBER_SCHEMA = pa.schema(
    [
        SEARCH_RESULT_SCHEMA.field(name)
        for name in ("doc_id", "path", "n_shingles", "sketch")
    ]
)
# Identifies two blocks of the same node, or a block paired with itself.
BLOCK_PAIR_KEYS = ["path", "low", "high"]
BLOCK_PAIR_SCHEMA = pa.schema(
    {"path": pa.binary()}
    | dict.fromkeys(["low", "high", "block", "doc_id", "component_id"], pa.int64())
)


@dataclass(frozen=True)
class Forest:
    """A forest that finds a pair with Jaccard similarity ``threshold`` with probability ``recall``.

    This is the worst case, where the pair's node never shrinks to ``leaf_size`` and splits at all
    ``depth`` levels. Recall is much higher for more similar pairs and for pairs in small nodes.
    A greater depth requires more trees but produces fewer false positive collisions.
    """

    threshold: float = 0.8
    recall: float = 0.999
    depth: int = 6
    leaf_size: int = 24
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 - SKETCH_FALSE_NEGATIVE_RATE
        ):
            raise ValueError("The threshold and the recall must lie between 0 and 1.")

    @cached_property
    def n_trees(self) -> int:
        """The minimum number of trees for the target recall, given that they share one signature."""
        collision_probs = (np.arange(NUM_TOKENS + 1) / NUM_TOKENS) ** self.depth
        match_count_pmf = _binomial_pmf(self.threshold)
        for n_trees in range(1, 256**TREE_BYTES):
            if (
                match_count_pmf @ (1 - collision_probs) ** n_trees
                + SKETCH_FALSE_NEGATIVE_RATE
                <= 1 - self.recall
            ):
                return n_trees
        raise ValueError("This recall takes too many trees; lower the depth.")

    @cached_property
    def max_distance(self) -> int:
        """The sketch Hamming distance that a pair at the threshold almost never exceeds."""
        cdf = np.cumsum(_binomial_pmf((1 - self.threshold) / 2))
        return int(np.searchsorted(cdf, 1 - SKETCH_FALSE_NEGATIVE_RATE))

    def signatures(self, sets: HashSequences) -> np.ndarray:
        """Compute each set's MinHash signature: one byte for each of ``NUM_TOKENS`` permutations."""
        elements = sets.values.astype(np.uint32)
        is_nonempty = sets.lengths > 0
        starts = sets.bounds[:-1][is_nonempty]
        multipliers = self._draws(NUM_TOKENS, 0).astype(np.uint32) | 1
        permuted = np.empty_like(elements)
        min_hashes = np.zeros((len(is_nonempty), NUM_TOKENS), np.uint64)
        min_hashes[is_nonempty] = np.transpose(
            [
                np.minimum.reduceat(
                    np.multiply(elements, multiplier, out=permuted), starts
                )
                for multiplier in multipliers
            ]
        )
        return mix64(min_hashes).astype(np.uint8)

    def search(self, signatures: DataFrame) -> DataFrame:
        """Find candidate pairs from ``doc_id``, ``n_shingles`` and ``signature``.

        The result has ``SEARCH_RESULT_SCHEMA``. A node is *dense* if it is still oversized at full
        depth; its members are then paired with only a few neighbours. Dense nodes and nodes that
        may span a batch boundary are left unresolved for :meth:`meetings` to process.
        """
        sort_keys = [F.col("path"), F.xxhash64("doc_id", "path")]
        members = map_batches(signatures, self._members, MEMBER_SCHEMA)
        sorted_members = members.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        return map_batches(sorted_members, self._grow, SEARCH_RESULT_SCHEMA)

    def meetings(self, members: DataFrame) -> DataFrame:
        """Return members of unresolved nodes that have a candidate with another ``component_id``.

        Each node is hash-partitioned into blocks of bounded size, and a member is emitted for each
        block pair in which it has such a candidate; the document pairs are never emitted. Blocks
        of a node's largest component are not compared with each other, so an already connected
        cluster of near-duplicates costs at most linear work.
        """
        node_stats = checkpoint_with_size(
            members.groupBy("path", "component_id")
            .agg(*aliased_exprs(members="count(*)", load=_block_count_expr()))
            .groupBy("path")
            .agg(
                *aliased_exprs(
                    members="sum(members)",
                    largest="max_by(component_id, load)",
                    inner="ceil(max(load))",
                    outer="ceil(sum(load) - max(load))",
                )
            )
        )
        in_largest = F.expr("component_id = largest")
        n_largest_blocks = F.col("inner")
        n_other_blocks = F.col("outer")
        doc_hash = F.xxhash64("doc_id")
        block = F.when(
            in_largest, n_other_blocks + F.pmod(doc_hash, n_largest_blocks)
        ).otherwise(F.pmod(doc_hash, n_other_blocks))
        paired_blocks = F.sequence(
            F.lit(0),
            F.when(in_largest, n_other_blocks).otherwise(
                n_other_blocks + n_largest_blocks
            )
            - 1,
        )
        block_pairs = (
            join_lookup(members, node_stats, ["path"], "members")
            .filter(n_other_blocks > 0)
            .select(
                *members.columns,
                block.alias("block"),
                F.explode(paired_blocks).alias("met"),
            )
            .withColumns(
                {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
            )
        )
        return map_groups(
            block_pairs, BLOCK_PAIR_KEYS, self._compare_blocks, BLOCK_PAIR_SCHEMA
        )

    def _draws(self, count: int, stream: int) -> np.ndarray:
        initial_state = mix64(np.array([2 * self.seed + stream], np.uint64))
        return mix64(
            initial_state + np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )

    def _members(self, batch: pa.RecordBatch) -> Iterator[list]:
        signatures = binary_to_matrix(batch["signature"])
        sketches = matrix_to_binary(np.packbits(signatures & 1, axis=1))
        row_indices = np.arange(len(signatures))
        for tree_id, root_hash in enumerate(self._draws(self.n_trees, 1)):
            paths = np.empty((len(row_indices), TREE_BYTES + self.depth), np.uint8)
            paths[:, :TREE_BYTES] = list(tree_id.to_bytes(TREE_BYTES))
            node_hashes = np.full(len(row_indices), root_hash)
            for level in range(TREE_BYTES, paths.shape[1]):
                paths[:, level] = signatures[row_indices, node_hashes % NUM_TOKENS]
                node_hashes = mix64(node_hashes + GOLDEN_GAMMA + paths[:, level])
            yield [
                batch["doc_id"],
                matrix_to_binary(paths),
                batch["n_shingles"],
                sketches,
            ]

    def _grow(self, batch: pa.RecordBatch) -> Iterator[list]:
        """Split the oversized nodes of a sorted batch level by level, then compare within leaves."""
        paths = binary_to_matrix(batch["path"])
        path_changes = (paths[1:] != paths[:-1]).T
        is_node_start = np.append(True, path_changes[:TREE_BYTES].any(axis=0))
        for level_changes in path_changes[TREE_BYTES:]:
            is_node_start[1:] |= level_changes & self._is_large(is_node_start)[1:]
        yield from self._pairs_in_leaves(batch, is_node_start)
        yield self._unfinished(batch, is_node_start)

    def _pairs_in_leaves(
        self, batch: pa.RecordBatch, is_leaf_start: np.ndarray
    ) -> Iterator[list]:
        """Yield candidate pairs by comparing each leaf's contiguous rows at increasing offsets."""
        sets = _Sets(batch)
        is_dense = self._is_large(is_leaf_start)
        left = np.arange(batch.num_rows)
        is_leaf_end = np.append(is_leaf_start[1:], True)
        for offset in range(1, max(self.leaf_size, DENSE_CLUSTER_NEIGHBOURS + 1)):
            left = left[~is_leaf_end[left + offset - 1]]
            if offset > DENSE_CLUSTER_NEIGHBOURS:
                left = left[~is_dense[left]]
            *pair_indices, distances = self._alike(sets, left, left + offset)
            if len(distances):
                yield [
                    *sets.ids[pair_indices],
                    distances,
                    *[pa.nulls(len(distances))] * 3,
                ]

    def _unfinished(self, batch: pa.RecordBatch, is_leaf_start: np.ndarray) -> list:
        paths = binary_to_matrix(batch["path"])
        is_dense = self._is_large(is_leaf_start)
        at_batch_boundary = (paths == paths[0]).all(axis=1) | (paths == paths[-1]).all(
            axis=1
        )
        majority_distances = np.zeros(batch.num_rows, np.int32)
        sketches = binary_to_matrix(batch["sketch"])[is_dense]
        majority_distances[is_dense] = _distances_from_majority(
            sketches, is_leaf_start[is_dense]
        )
        members = batch.add_column(
            1, "distance", pa.array(majority_distances, mask=~is_dense)
        )
        doc_ids, *other_columns = members.filter(is_dense | at_batch_boundary).columns
        return [doc_ids, pa.nulls(len(doc_ids)), *other_columns]

    def _is_large(self, is_node_start: np.ndarray) -> np.ndarray:
        node_ids = np.cumsum(is_node_start)
        return np.bincount(node_ids)[node_ids] > self.leaf_size

    def _compare_blocks(self, block_pair: pa.Table) -> list:
        left, right, is_cross_component = split_block_pair(block_pair)
        left_indices, right_indices = np.nonzero(is_cross_component)
        left, right, _ = self._alike(
            _Sets(block_pair), left[left_indices], right[right_indices]
        )
        return (
            block_pair.select(BLOCK_PAIR_SCHEMA.names)
            .take(np.union1d(left, right))
            .columns
        )

    def _alike(
        self, sets: "_Sets", left: np.ndarray, right: np.ndarray
    ) -> list[np.ndarray]:
        """Return the row pairs that pass the sketch and size filters, with their sketch distances."""
        distances = np.zeros(len(left), np.int32)
        for bits in sets.sketches:
            distances += np.bitwise_count(bits[left] ^ bits[right])
        candidates = np.flatnonzero(distances <= self.max_distance)
        smaller, larger = np.sort(
            [sets.sizes[left[candidates]], sets.sizes[right[candidates]]], axis=0
        )
        candidates = candidates[smaller + 1 > self.threshold * larger]
        return [left[candidates], right[candidates], distances[candidates]]


def build_centre_block_pairs(members: DataFrame) -> DataFrame:
    """Assign each member of a dense node to one block pair with the centre of a dense cluster.

    Independently edited copies may match their original but not each other. The centre, the member
    closest to the majority sketch, is taken to be the original.
    """
    dense_members = members.filter("distance IS NOT NULL")
    agg_exprs = aliased_exprs(
        centre="min(struct(distance, doc_id)).doc_id",
        off_centre="min(distance)",
        members="count(*)",
        blocks=f"ceil({_block_count_expr()})",
    )
    centres = checkpoint_with_size(dense_members.groupBy("path").agg(*agg_exprs))
    return (
        join_lookup(dense_members, centres, ["path"], "members")
        .groupBy("doc_id")
        .agg(
            *aliased_exprs(
                best="min(struct(distance + off_centre, centre, path, blocks))"
            )
        )
        .select(
            "*",
            "best.path",
            *aliased_exprs(low="0L", high="1 + pmod(xxhash64(doc_id), best.blocks)"),
        )
        .selectExpr(
            *BLOCK_PAIR_KEYS,
            "stack(2, low, best.centre, high, doc_id) AS (block, doc_id)",
        )
        .distinct()
        .withColumn("component_id", F.col("doc_id"))
    )


def split_block_pair(block_pair: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of both blocks and a mask of their cross-component pairs."""
    blocks = block_pair["block"].to_numpy()
    components = block_pair["component_id"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == block_pair[side][0].as_py())
        for side in ("low", "high")
    )
    return left, right, components[left, None] != components[right]


class _Sets:
    def __init__(self, rows: pa.RecordBatch | pa.Table) -> None:
        self.ids = rows["doc_id"].to_numpy()
        self.sizes = rows["n_shingles"].to_numpy()
        self.sketches = binary_to_matrix(rows["sketch"]).view(np.uint64).T.copy()


def _distances_from_majority(
    sketches: np.ndarray, is_node_start: np.ndarray
) -> np.ndarray:
    """Return each sketch's Hamming distance from the bitwise majority of its node."""
    signs = 2 * np.unpackbits(sketches, axis=1).view(np.int8) - 1
    majority_bits = (
        np.add.reduceat(signs, np.flatnonzero(is_node_start), dtype=np.int32) > 0
    )
    return np.count_nonzero(
        (signs > 0) != majority_bits[np.cumsum(is_node_start) - 1], axis=1
    )


def _block_count_expr() -> str:
    """Return a SQL aggregate for the fractional number of blocks that the rows require."""
    return f"greatest(count(*) / {BLOCK_ROWS}, sum(n_shingles) / {BLOCK_SHINGLES})"


def _binomial_pmf(p: float) -> np.ndarray:
    """Return the binomial PMF for ``NUM_TOKENS`` trials with success probability ``p``."""
    return np.array(
        [
            comb(NUM_TOKENS, k) * p**k * (1.0 - p) ** (NUM_TOKENS - k)
            for k in range(NUM_TOKENS + 1)
        ]
    )
