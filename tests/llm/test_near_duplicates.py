"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import create_docs_df, make_edge_case_rows, generate_words
from tests.support import assert_rows_equal
from vitalpanel.llm import chosen_path, components
from vitalpanel.llm.chosen_path import Forest
from vitalpanel.llm.near_duplicates import (
    _filter_linkable_members,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from vitalpanel.llm.queries import duplicate_groups
from vitalpanel.llm.words import hash_whitespace_tokens
from vitalpanel.sources.tables import create_small_table


def brute_force_components(nodes, edges) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force_duplicate_groups(
    texts: dict[int, str], shingle_size: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = text.encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingles[doc_id] = {
            tuple(tokens[start : start + shingle_size]) for start in starts
        }
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if x and 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y))
        if 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    component_ids = brute_force_components(shingles, edges)
    return [
        (n, len(shingles[n]), component_ids[n], n == component_ids[n]) for n in shingles
    ]


def apply_random_edits(rng: Random, original: list[str], n_edits: int) -> list[str]:
    replacements = dict(
        zip(
            rng.sample(range(len(original)), n_edits),
            generate_words(rng, n_edits),
            strict=True,
        )
    )
    return [replacements.get(index, word) for index, word in enumerate(original)]


def generate_prefix_pairs(
    rng: Random, length: int, prefix_length: int, n_pairs: int
) -> list[str]:
    """Generate unrelated texts, each followed by its prefix of ``prefix_length`` words."""
    originals = [generate_words(rng, length) for _ in range(n_pairs)]
    return [
        " ".join(text[:n_words])
        for text in originals
        for n_words in (length, prefix_length)
    ]


def test_sample_corpus_groups_match_brute_force(spark, medium_data, documents):
    assert_rows_equal(
        duplicate_groups(spark, medium_data),
        brute_force_duplicate_groups(documents.text.to_dict(), 2),
    )


def test_clusters_chains_and_borderline_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "BLOCK_ROWS", 20)
    rng = Random(5)
    template = generate_words(rng, 100)
    chain = [generate_words(rng, 100)]
    # Near-duplicates, plus outliers that match only a few of them or none.
    cluster = [
        apply_random_edits(rng, template, rng.choice([0, 1, 2, 3, 9, 11, 12, 14]))
        for _ in range(500)
    ]
    cluster += [apply_random_edits(rng, member, 10) for member in cluster[:60]]
    for _ in range(60):
        chain.append(apply_random_edits(rng, chain[-1], 9))
    texts = [" ".join(text) for text in cluster + chain]
    texts += generate_prefix_pairs(rng, 100, 80, 40) + generate_prefix_pairs(
        rng, 100, 79, 40
    )
    texts = dict(zip(rng.sample(range(-500, 5000), len(texts)), texts, strict=True))
    groups = find_near_duplicate_groups(
        create_docs_df(spark, texts.items()),
        shingle_words=1,
        forest=Forest(leaf_size=6),
    )
    assert_rows_equal(groups, brute_force_duplicate_groups(texts, 1))


def test_meets_target_recall_when_nodes_never_reach_leaf_size(spark):
    forest = Forest(recall=0.9, leaf_size=1)
    texts = generate_prefix_pairs(Random(2), 50, 40, 600)
    groups = find_near_duplicate_groups(
        create_docs_df(spark, enumerate(texts)), shingle_words=1, forest=forest
    )
    assert 0.87 < groups.filter("NOT kept").count() / 600 < 0.97


def test_signature_match_rate_approximates_jaccard_similarity():
    pairs = generate_prefix_pairs(Random(3), 120, 60, 20)
    signatures = Forest().signatures(
        hash_whitespace_tokens(pa.array(pairs)).shingles(1)
    )
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.5, abs=0.03)


def test_connects_star_cluster_without_pairwise_comparison(spark, monkeypatch):
    rng = Random(8)
    original = generate_words(rng, 200)
    texts = [
        " ".join(apply_random_edits(rng, original, 0 if n == 777 else 17))
        for n in range(3000)
    ]
    candidate_counts = []
    original_method = Forest.meetings

    def spy(forest, members):
        candidate_counts.append(original_method(forest, members).count())
        return original_method(forest, members)

    monkeypatch.setattr(Forest, "meetings", spy)
    groups = find_near_duplicate_groups(
        create_docs_df(spark, enumerate(texts)), shingle_words=1
    )
    assert_rows_equal(groups.select("component_id"), [(0,)] * 3000)
    assert candidate_counts == [0]


def test_prunes_templated_pages_before_pairwise_comparison(spark, monkeypatch):
    rng = Random(9)
    template = generate_words(rng, 84)
    pages = [
        template + [f"{word}{page}" for word in generate_words(rng, 16)]
        for page in range(600)
    ]
    # Some pages have a near-duplicate, so their words are unique to a group, not to one document.
    pages += [[*page, f"again{index}"] for index, page in enumerate(pages[:200])]
    texts = dict(enumerate(map(" ".join, pages)))
    candidate_doc_counts = []
    original_method = Forest.meetings

    def spy(forest, members):
        candidate_doc_counts.append(members.select("doc_id").distinct().count())
        return original_method(forest, members)

    monkeypatch.setattr(Forest, "meetings", spy)
    groups = find_near_duplicate_groups(
        create_docs_df(spark, texts.items()), shingle_words=1
    )
    assert_rows_equal(groups, brute_force_duplicate_groups(texts, 1))
    assert candidate_doc_counts == [0]


@pytest.mark.usefixtures("as_if_large")
def test_pruning_retains_all_members_that_meet_threshold(spark):
    def make_shingles(n_shared: int, unique_start: int, n_unique: int) -> list[int]:
        return [*range(n_shared), *range(unique_start, unique_start + n_unique)]

    rows = [
        (1, 1, make_shingles(80, 0, 0)),
        (2, 2, make_shingles(80, 200, 20)),
        (3, 3, make_shingles(80, 300, 21)),
        # Two texts share an id and two share a component; the shorter of each pair can match.
        (4, 4, make_shingles(80, 400, 20)),
        (4, 4, make_shingles(80, 500, 90)),
        (5, 5, make_shingles(80, 600, 20)),
        (6, 5, make_shingles(80, 600, 90)),
    ]
    df = create_small_table(
        spark, rows, "doc_id long, component_id long, shingles array<long>"
    )
    members = df.selectExpr(
        "doc_id",
        "component_id",
        "X'00' AS path",
        "bigint(size(shingles)) AS n_shingles",
    )
    candidates = _filter_linkable_members(members, df.drop("component_id"), 0.8)
    assert (
        {1, 2, 4, 5} <= {row.doc_id for row in candidates.collect()} <= {1, 2, 4, 5, 6}
    )


def test_skips_comparisons_within_connected_component(spark):
    members = spark.range(5000).selectExpr(
        "id AS doc_id",
        "X'00' AS path",
        "9L AS n_shingles",
        "unhex(repeat('0', 64)) AS sketch",
    )
    assert Forest().meetings(members.selectExpr("*", "0L AS component_id")).isEmpty()
    candidates = Forest().meetings(
        members.selectExpr("*", "doc_id DIV 4999 AS component_id")
    )
    sizes = [
        row["count"]
        for row in candidates.groupBy(chosen_path.BLOCK_PAIR_KEYS).count().collect()
    ]
    assert sum(sizes) == 4999 + len(sizes)
    assert max(sizes) < 1.5 * chosen_path.BLOCK_ROWS


@pytest.mark.usefixtures("as_if_large")
def test_distributed_connected_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 150)
    rng = Random(1)
    edges = [(n, n + 1) for n in range(400)] + [(9000, n) for n in range(1000, 1400)]
    edges += [tuple(rng.sample(range(-500, -1), 2)) for _ in range(250)]
    result = components.connected_components(
        create_small_table(spark, edges, "doc_id long, other_id long")
    )
    nodes = {node for edge in edges for node in edge}
    assert_rows_equal(result.frame, brute_force_components(nodes, edges).items())


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs = create_docs_df(
        spark, [*rows, (3, "ONE row,\tdelivered  twice"), (4, rows[4][1] + " end")]
    )
    expected_groups = [
        *((n, 0, n, True) for n in (-(2**63), -2, -1)),
        (None, 1, None, True),
        *[(-7, 1, -7, True)] * 2,
        (3, 1, -7, False),
        (4, 59_997, 4, True),
        (2**63 - 1, 59_996, 4, False),
    ]
    assert_rows_equal(find_near_duplicate_groups(docs), expected_groups)
    expected_rows = {row for row in docs.collect() if row.doc_id not in (3, 2**63 - 1)}
    assert_rows_equal(drop_near_duplicates(docs), expected_rows)
