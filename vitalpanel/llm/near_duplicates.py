"""Near-duplicate document detection using a chosen-path similarity join over MinHash signatures.

1. Deduplicate documents with identical shingle sets by linking them to one representative.
2. Generate candidate pairs among the representatives with
   :class:`~vitalpanel.llm.chosen_path.Forest`.
3. Verify each document's closest few candidates against the full shingle sets, plus its link to the
   node's centre if it is in an oversized node. This connects a group of any size in linear work.
4. Verify every remaining candidate pair that still spans two components, so no link found by the
   trees is lost. Members of oversized nodes are pruned if they have too many exclusive shingles to
   reach the threshold. The rest are compared in block pairs, emitting only the links that merge
   components.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.llm.arrays import matrix_to_binary
from vitalpanel.llm.chosen_path import (
    BLOCK_PAIR_KEYS,
    MEMBER_SCHEMA,
    Forest,
    build_centre_block_pairs,
    split_block_pair,
)
from vitalpanel.llm.columns import select_id_and_text
from vitalpanel.llm.components import (
    connected_components,
    canonicalize_pairs,
    find_local_components,
    with_component,
)
from vitalpanel.llm.tasks import map_batches, map_groups, slice_by_bytes
from vitalpanel.llm.words import HashSequences, hash_whitespace_tokens
from vitalpanel.operators.lookup import broadcast_if_small, join_lookup
from vitalpanel.sources.scratch import checkpointed, checkpoint_with_size, staged

SHINGLE_WORDS = 5
INITIAL_PAIRS_PER_DOC = 3
SHINGLES_PER_PRODUCT = 4096

SIGNATURE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "signature": pa.binary(),
    }
)
PAIR_SCHEMA = pa.schema({"doc_id": pa.int64(), "other_id": pa.int64()})
SHINGLE_SET_SCHEMA = pa.schema({"doc_id": pa.int64(), "shingles": pa.list_(pa.int64())})


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    forest: Forest = Forest(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its
    distinct shingles as 64-bit hashes; a text shorter than ``shingle_words`` words has one shingle.
    Documents are linked if their sets meet the forest's Jaccard threshold. ``component_id`` is the
    smallest id in the connected component, and the document with that id is the one kept.

    Texts that are null or have no words are never linked. Neither are rows with a null id, which
    get a null component and are kept. Rows with the same id get the same component. Other columns
    are ignored.
    """
    texts = select_id_and_text(docs, id_col, text_col)

    def compute_signatures(batch: pa.RecordBatch) -> Iterator[list]:
        for ids, sets in _compute_shingle_sets(batch, shingle_words):
            fingerprints = [
                blake2b(sets[row], digest_size=16).digest() for row in range(len(ids))
            ]
            yield [
                ids,
                sets.lengths,
                fingerprints,
                matrix_to_binary(forest.signatures(sets)),
            ]

    with staged(
        map_batches(texts, compute_signatures, SIGNATURE_SCHEMA), "signatures"
    ) as signatures:
        linkable = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        with staged(
            _deduplicate_shingle_sets(linkable), "distinct-sets"
        ) as distinct_sets:
            links = _link_distinct_sets(distinct_sets, texts, shingle_words, forest)
            duplicated_sets = distinct_sets.filter("copies > 1").select(
                "fingerprint", "doc_id", "copies"
            )
            representatives = checkpoint_with_size(
                duplicated_sets.withColumnRenamed("doc_id", "other_id")
            )
        fingerprints = linkable.select("doc_id", "fingerprint")
        exact_matches = join_lookup(
            fingerprints, representatives, ["fingerprint"], "copies"
        )
        components = connected_components(
            exact_matches.select(PAIR_SCHEMA.names).union(links)
        )
        return checkpointed(
            with_component(
                signatures.select("doc_id", "n_shingles"), components
            ).selectExpr(
                "doc_id",
                "n_shingles",
                "component_id",
                "doc_id <=> component_id AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    forest: Forest = Forest(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` marks as kept, unchanged.

    Rows with the same id and text are deduplicated.
    """
    groups = find_near_duplicate_groups(
        docs,
        shingle_words=shingle_words,
        forest=forest,
        id_col=id_col,
        text_col=text_col,
    )
    duplicate_ids = checkpoint_with_size(
        groups.filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .drop("count")
    )
    duplicate_lookup = broadcast_if_small(duplicate_ids)
    join_condition = docs[id_col] == duplicate_lookup["doc_id"]
    unique_docs = docs.join(duplicate_lookup, join_condition, "left_anti")
    if duplicate_ids.frame.filter("kept").isEmpty():
        return unique_docs
    repeated_id_docs = docs.join(
        duplicate_lookup.filter("kept"), join_condition, "left_semi"
    )
    return unique_docs.union(repeated_id_docs.dropDuplicates([id_col, text_col]))


def _compute_shingle_sets(
    batch: pa.RecordBatch, shingle_words: int
) -> Iterator[tuple[pa.Array, HashSequences]]:
    for rows in slice_by_bytes(batch["text"]):
        words = hash_whitespace_tokens(batch["text"][rows])
        yield batch["doc_id"][rows], words.shingles(shingle_words).distinct()


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    return signatures.groupBy("fingerprint", "n_shingles", "signature").agg(
        *aliased_exprs(doc_id="min(doc_id)", copies="count(*)")
    )


def _link_distinct_sets(
    distinct_sets: DataFrame, texts: DataFrame, shingle_words: int, forest: Forest
) -> DataFrame:
    """Return enough links to reproduce the connected components of the verified candidates."""

    def build_shingle_sets(batch: pa.RecordBatch) -> Iterator[list]:
        return (
            [ids, sets.to_arrow()]
            for ids, sets in _compute_shingle_sets(batch, shingle_words)
        )

    signatures = distinct_sets.select("doc_id", "n_shingles", "signature")
    with staged(forest.search(signatures), "findings") as search_results:
        candidates = search_results.filter("other_id != doc_id").select(
            *PAIR_SCHEMA.names, "distance"
        )
        pairs = checkpointed(canonicalize_pairs(candidates).distinct())
        unresolved = search_results.filter("other_id IS NULL").select(
            *MEMBER_SCHEMA.names, "distance"
        )
        initial_pairs = checkpointed(_select_closest_pairs(pairs))
        paired_ids = initial_pairs.select(
            F.explode(F.array(*PAIR_SCHEMA.names)).alias("doc_id")
        )
        candidate_ids = checkpoint_with_size(
            paired_ids.union(unresolved.select("doc_id")).distinct()
        )
        candidate_texts = texts.join(
            broadcast_if_small(candidate_ids), "doc_id", "left_semi"
        )
        with staged(
            map_batches(candidate_texts, build_shingle_sets, SHINGLE_SET_SCHEMA), "sets"
        ) as sets:
            verify = partial(_verify_candidates, sets, forest.threshold)
            components = connected_components(
                verify(initial_pairs, build_centre_block_pairs(unresolved))
            )
            labelled_pairs = with_component(
                with_component(pairs, components), components, "other_id", "other"
            )
            cross_component_pairs = labelled_pairs.filter(
                "component_id != other"
            ).select(PAIR_SCHEMA.names)
            linkable = _filter_linkable_members(
                with_component(unresolved, components), sets, forest.threshold
            )
            remaining_links = verify(cross_component_pairs, forest.meetings(linkable))
            return checkpointed(remaining_links.union(components.frame))


def _select_closest_pairs(pairs: DataFrame) -> DataFrame:
    """Select each document's closest pairs, smaller ids first so tight cliques also link outwards."""
    symmetric_pairs = pairs.union(pairs.select("other_id", "doc_id", "distance"))
    sort_keys = [
        F.col("other_id") > F.col("doc_id"),
        "distance",
        F.xxhash64(*PAIR_SCHEMA.names),
    ]
    # The leaf size bounds the number of pairs per document in each tree.
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(*sort_keys))
    top_pairs = symmetric_pairs.withColumn("place", rank).filter(
        F.col("place") <= INITIAL_PAIRS_PER_DOC
    )
    return canonicalize_pairs(top_pairs.select(PAIR_SCHEMA.names)).distinct()


def _filter_linkable_members(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Keep the members of unresolved nodes that could still link to another component.

    The upper bound on a member's similarity assumes it shares every shingle not exclusive to its
    component with a set as small as any in the node. Members whose bound is below the threshold
    need no comparison, so pages that fill the same template with different text cost linear work.
    """
    node_aggs = aliased_exprs(
        members="count(*)",
        smallest="min(n_shingles)",
        is_split="min(component_id) != max(component_id)",
    )
    node_stats = checkpoint_with_size(members.groupBy("path").agg(*node_aggs))
    split_members = checkpointed(
        join_lookup(members, node_stats, ["path"], "members").filter("is_split")
    )
    candidates = checkpoint_with_size(
        split_members.select("doc_id", "component_id").distinct()
    )
    if not candidates.row_count:
        return split_members.select(members.columns)
    exclusive_counts = checkpoint_with_size(
        _count_exclusive_shingles(sets.join(broadcast_if_small(candidates), "doc_id"))
    )
    max_overlap = F.col("n_shingles") - F.zeroifnull("n_own")
    return (
        join_lookup(split_members, exclusive_counts, ["component_id"], "holders")
        .filter(
            _meets_jaccard_threshold(
                threshold,
                max_overlap,
                F.col("n_shingles") + F.greatest("smallest", max_overlap),
            )
        )
        .select(members.columns)
    )


def _count_exclusive_shingles(sets: DataFrame) -> DataFrame:
    """Count each component's sets (``holders``) and exclusive shingles (``n_own``).

    A shingle is exclusive if it occurs in every set of the component and in no other set.
    """
    shingle_aggs = aliased_exprs(
        component_id="min(component_id)", last="max(component_id)", holders="count(*)"
    )
    exclusive_counts = (
        sets.select("component_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(*shingle_aggs)
        .filter("component_id = last")
        .groupBy("component_id", "holders")
        .agg(*aliased_exprs(n_own="count(*)"))
    )
    component_sizes = sets.groupBy("component_id").agg(
        *aliased_exprs(holders="count(*)")
    )
    return component_sizes.join(exclusive_counts, ["component_id", "holders"], "left")


def _verify_candidates(
    sets: DataFrame, threshold: float, pairs: DataFrame, meetings: DataFrame
) -> DataFrame:
    """Verify document pairs and block pairs (``meetings``) on the full sets and return the links."""
    block_pair_sets = meetings.join(sets, "doc_id")
    overlap = F.size(F.array_intersect("shingles", "others")).cast("long")
    size_sum = F.size("shingles").cast("long") + F.size("others")
    return (
        pairs.join(sets, "doc_id")
        .join(sets.toDF("other_id", "others"), "other_id")
        .filter(_meets_jaccard_threshold(threshold, overlap, size_sum))
        .select(PAIR_SCHEMA.names)
        .union(
            map_groups(
                block_pair_sets,
                BLOCK_PAIR_KEYS,
                partial(_link_block_pair, threshold),
                PAIR_SCHEMA,
            )
        )
    )


def _link_block_pair(threshold: float, meeting: pa.Table) -> list[np.ndarray]:
    """Compare two blocks' shingle sets by matrix multiplication and link matching components."""
    left, right, is_cross_component = split_block_pair(meeting)
    sets = meeting["shingles"].combine_chunks()
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    _, shingle_ids, doc_freqs = np.unique(
        sets.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    batch_ids, columns = np.divmod(
        np.cumsum(doc_freqs > 1)[shingle_ids[is_shared]], SHINGLES_PER_PRODUCT
    )
    overlap = np.zeros(is_cross_component.shape, np.int64)
    for batch_id in np.unique(batch_ids):
        incidence = np.zeros((len(sizes), columns.max() + 1), np.float32)
        incidence[rows[batch_ids == batch_id], columns[batch_ids == batch_id]] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    is_linked = is_cross_component & _meets_jaccard_threshold(
        threshold, overlap, sizes[left, None] + sizes[right]
    )
    left_idx, right_idx = np.nonzero(is_linked)
    return find_local_components(
        meeting["component_id"].to_numpy()[[left[left_idx], right[right_idx]]]
    )


def _meets_jaccard_threshold[T: (Column, np.ndarray)](
    threshold: float, overlap: T, size_sum: T
) -> T:
    """Check whether the Jaccard similarity is at least the threshold, using integer arithmetic."""
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    return (denominator + numerator) * overlap >= numerator * size_sum
