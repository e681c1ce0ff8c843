"""Exact top-k inner product search using a pivot-distance index (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot ``p`` and its distance to it. For a query ``q`` and a
vector ``x``, the triangle inequality gives ``|q - x| >= ||q - p| - |x - p||``. Since
``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, this yields an upper bound on the score. A second bound,
``q.p + |q| |x - p|``, is tighter when norms differ. A query scans annuli in descending order of
upper bound and stops when the bound falls below its k-th best score.

The key space is range-partitioned into cells: one per pivot, or several concentric rings for a
pivot with many rows. A query first searches its home cell to establish a score threshold, then is
routed only to cells whose upper bound meets that threshold. Vectors and queries are cogrouped in
bounded-size blocks, so neither side is broadcast and any skew from duplicate vectors is tolerated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.llm.columns import column
from vitalpanel.llm.sampling import bounded_sample
from vitalpanel.llm.tasks import to_record_batch, map_batches
from vitalpanel.sources.scratch import checkpointed

N_PIVOTS = 32
SAMPLE_ROWS = 4096
KMEANS_ITERATIONS = 8
PART_ROWS = 16_384
# Minimum number of sampled vectors per ring, so the sample size bounds the number of cells.
RING_SAMPLES = 4
QUERIES_PER_SHARD = 4096
ANNULUS_ROWS = 256
ROUNDING_TOLERANCE = 1e-6
LOWEST, HIGHEST = -(2**63), 2**63 - 1

VECTOR_TYPE = pa.list_(pa.int64())
INDEX_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "vector": VECTOR_TYPE,
        "cell": pa.int32(),
        "distance": pa.float64(),
        "norm": pa.float64(),
    }
)
ROUTES_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vector": VECTOR_TYPE,
        "floor": pa.int64(),
        "home": pa.int32(),
        "cell": pa.int32(),
    }
)
HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantise_vectors(
    df: DataFrame,
    *,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Quantise each vector component to ``floor(scale * x)`` so that scores are exact.

    Returns ``vec_id`` and ``vector``; other columns are ignored. Rows with a null id, a null
    vector, or a null or non-finite component are dropped.
    """
    components = column(vector_col).cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    return df.where(column(id_col).isNotNull() & is_finite).select(
        column(id_col).cast("long").alias("vec_id"),
        F.transform(components, lambda x: F.floor(x * scale)).alias("vector"),
    )


@dataclass(frozen=True)
class KeyRanges:
    """The pivots and the start key of each cell."""

    pivots: np.ndarray
    starts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_pivots: int, n_rows: int) -> Self:
        """Fit pivots and split each one's distance range into rings of about ``PART_ROWS`` rows."""
        pivots = _fit_centroids(sample, n_pivots)
        keys = np.sort(_keys(sample, pivots))
        samples_per_ring = max(
            ceil(len(sample) * PART_ROWS / max(n_rows, 1)), RING_SAMPLES
        )
        rank_in_pivot = np.arange(len(keys)) - np.searchsorted(keys.real, keys.real)
        split_keys = keys[(rank_in_pivot > 0) & (rank_in_pivot % samples_per_ring == 0)]
        return cls(pivots, np.union1d(np.arange(len(pivots)), split_keys))

    @property
    def cell_pivots(self) -> np.ndarray:
        return self.pivots[self.starts.real.astype(np.int64)]

    def locate(self, batch: pa.RecordBatch) -> Iterator[list]:
        """Assign each vector to a cell and compute its distance to the pivot and its norm."""
        points = _to_matrix(batch["vector"], self.pivots.shape[1]).astype(np.float64)
        keys = _keys(points, self.pivots)
        cells = np.searchsorted(self.starts, keys, side="right") - 1
        yield [
            batch["vec_id"],
            batch["vector"],
            cells,
            keys.imag,
            np.linalg.norm(points, axis=1),
        ]


@dataclass(frozen=True)
class CellStats:
    """Per-cell pivot, vector count, minimum and maximum pivot distance, and maximum norm."""

    pivots: np.ndarray
    sizes: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    longest: np.ndarray

    def route(self, batch: pa.RecordBatch) -> Iterator[list]:
        """Replicate each query to every cell whose score upper bound is at least its ``floor``."""
        queries = _to_matrix(batch["vector"], self.pivots.shape[1]).astype(np.float64)
        stats = self.pivots, self.nearest, self.farthest, self.longest
        for cell in np.flatnonzero(self.sizes):
            upper_bounds = _score_upper_bounds(
                queries, *(stat[[cell]] for stat in stats)
            )
            is_routed = upper_bounds[:, 0] >= batch["floor"].to_numpy()
            yield [*batch.filter(is_routed).columns, np.full(is_routed.sum(), cell)]


@dataclass(frozen=True)
class PivotIndex:
    """A vector index keyed by nearest pivot and distance to that pivot."""

    keyed: DataFrame
    ranges: KeyRanges
    cells: CellStats

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        n_pivots: int = N_PIVOTS,
        sample_rows: int = SAMPLE_ROWS,
    ) -> Self:
        """Build an index over the distinct rows of a :func:`quantise_vectors` result.

        Pivots are the k-means centroids of at most ``sample_rows`` distinct vectors, sampled by
        hash, and ring boundaries come from the same sample. Sampling affects pruning efficiency
        but never the results, because each cell's bounds are computed from all its rows. Shorter
        vectors are zero-padded.
        """
        sample = bounded_sample(vectors.select("vector"), sample_rows).toArrow()[
            "vector"
        ]
        n_rows, n_dims = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        ranges = KeyRanges.fit(
            _to_matrix(sample, n_dims or 1).astype(np.float64), n_pivots, n_rows
        )
        keyed_df = checkpointed(
            map_batches(vectors.distinct(), ranges.locate, INDEX_SCHEMA)
        )
        stats = np.zeros((4, len(ranges.starts)))
        agg_exprs = [F.count("*"), F.min("distance"), F.max("distance"), F.max("norm")]
        for cell, *values in keyed_df.groupBy("cell").agg(*agg_exprs).collect():
            stats[:, cell] = values
        return cls(keyed_df, ranges, CellStats(ranges.cell_pivots, *stats))

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the ``k`` highest-scoring vectors for each query, excluding the query's own id.

        ``queries`` is a :func:`quantise_vectors` result, and duplicate rows are dropped. The output
        has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id,
        and a query with fewer than ``k`` candidates returns all of them. Scores are clamped to the
        int64 range.
        """
        keyed_df = map_batches(queries.distinct(), self.ranges.locate, INDEX_SCHEMA)
        home_queries = checkpointed(
            keyed_df.select(F.col("vec_id").alias("query_id"), "vector", "cell")
        )
        home_part = F.pmod(F.xxhash64("query_id"), self._parts())
        initial_routes = home_queries.withColumns(
            {"floor": F.lit(LOWEST), "part": home_part}
        )
        initial_hits = checkpointed(self._visit(initial_routes, k))

        thresholds = initial_hits.groupBy("query_id").agg(
            *aliased_exprs(n="count(*)", lowest="min(score)")
        )
        bounded_queries = home_queries.join(
            thresholds.where(F.col("n") == k), "query_id", "left"
        ).select(
            "query_id",
            "vector",
            F.coalesce("lowest", F.lit(LOWEST)).alias("floor"),
            "cell",
        )
        remaining_routes = (
            checkpointed(map_batches(bounded_queries, self.cells.route, ROUTES_SCHEMA))
            .withColumn("part", F.explode(F.sequence(F.lit(0), self._parts() - 1)))
            .where((F.col("cell") != F.col("home")) | (F.col("part") != home_part))
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            initial_hits.union(self._visit(remaining_routes, k))
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(F.col("rank") <= k)
        )

    def _parts(self) -> Column:
        return _lookup_by_cell(np.maximum(np.ceil(self.cells.sizes / PART_ROWS), 1))

    def _visit(self, routes: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` hits in every cell partition it is routed to."""
        shards_per_cell = np.zeros(len(self.cells.pivots))
        route_counts = routes.groupBy("cell").count()
        for cell, queries_per_part in route_counts.select(
            "cell", F.col("count") / self._parts()
        ).collect():
            shards_per_cell[cell] = np.ceil(queries_per_part / QUERIES_PER_SHARD)
        n_shards = _lookup_by_cell(shards_per_cell)
        replicated_vectors = (
            self.keyed.where(n_shards > 0)
            .withColumn("part", F.pmod(F.xxhash64("vec_id"), self._parts()))
            .withColumn("lane", F.explode(F.sequence(F.lit(0), n_shards - 1)))
        )
        sharded_queries = routes.withColumn(
            "lane", F.pmod(F.xxhash64("query_id", "cell"), n_shards)
        )
        block_keys = ["cell", "part", "lane"]
        pivots = self.cells.pivots

        def search_cogroup(vectors: pa.Table, queries: pa.Table) -> pa.Table:
            if not (vectors.num_rows and queries.num_rows):
                return HITS_SCHEMA.empty_table()
            pivot = pivots[vectors["cell"][0].as_py()]
            return pa.Table.from_batches(
                [to_record_batch(search_block(vectors, queries, pivot, k), HITS_SCHEMA)]
            )

        blocks = replicated_vectors.groupBy(*block_keys).cogroup(
            sharded_queries.groupBy(*block_keys)
        )
        return blocks.applyInArrow(search_cogroup, from_arrow_schema(HITS_SCHEMA))


def search_block(
    vectors: pa.Table, queries: pa.Table, pivot: np.ndarray, k: int
) -> list:
    """Find each query's top ``k`` hits in a block by scanning annuli best-first with pruning."""
    vectors = vectors.sort_by([("distance", "ascending"), ("vec_id", "ascending")])
    points = _to_matrix(vectors["vector"], len(pivot))
    query_points = _to_matrix(queries["vector"], len(pivot))
    vec_ids = vectors["vec_id"].to_numpy()
    query_ids = queries["query_id"].to_numpy()
    radii = vectors["distance"].to_numpy()
    starts = np.arange(0, len(vec_ids), ANNULUS_ROWS)
    inner_radii = radii[starts]
    outer_radii = np.maximum.reduceat(radii, starts)
    max_norms = np.maximum.reduceat(vectors["norm"].to_numpy(), starts)
    upper_bounds = _score_upper_bounds(
        query_points.astype(np.float64),
        pivot[None],
        inner_radii,
        outer_radii,
        max_norms,
    )

    # Running top-k scores per query. Column 0 holds the lowest, which is the pruning threshold.
    top_scores = np.repeat(queries["floor"].to_numpy()[:, None], k, axis=1)
    hit_batches = [np.empty((3, 0), np.int64)]
    active = np.arange(len(query_points))
    for next_annulus in np.argsort(-upper_bounds, axis=1, kind="stable").T:
        active = active[
            upper_bounds[active, next_annulus[active]] >= top_scores[active, 0]
        ]
        for annulus in np.unique(next_annulus[active]):
            query_rows = active[next_annulus[active] == annulus]
            vec_rows = starts[annulus] + np.argsort(
                vec_ids[starts[annulus] :][:ANNULUS_ROWS]
            )
            is_not_self = query_ids[query_rows, None] != vec_ids[vec_rows]
            scores = np.where(
                is_not_self,
                exact_inner_products(query_points[query_rows], points[vec_rows]),
                LOWEST,
            )
            top_scores[query_rows] = np.partition(
                np.hstack([top_scores[query_rows], scores]), -k, axis=1
            )[:, -k:]
            is_tied = is_not_self & (scores == top_scores[query_rows, :1])
            is_hit = (scores > top_scores[query_rows, :1]) | is_tied & (
                np.cumsum(is_tied, axis=1) <= k
            )
            query_idx, vec_idx = np.nonzero(is_hit)
            hit_batches.append(
                np.stack(
                    [
                        query_rows[query_idx],
                        vec_ids[vec_rows[vec_idx]],
                        scores[query_idx, vec_idx],
                    ]
                )
            )

    hits = np.hstack(hit_batches)
    hit_query_rows, hit_ids, scores = hits[:, np.lexsort([hits[1], ~hits[2], hits[0]])]
    is_top_k = (
        np.arange(len(hit_query_rows)) - np.searchsorted(hit_query_rows, hit_query_rows)
        < k
    )
    return [query_ids[hit_query_rows[is_top_k]], hit_ids[is_top_k], scores[is_top_k]]


def exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products of integer rows, using floating point when it is exact."""
    a = left.astype(np.float64)
    b = right.astype(np.float64)
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.T.astype(object), LOWEST, HIGHEST
    ).astype(np.int64)


def _score_upper_bounds(
    queries: np.ndarray,
    pivots: np.ndarray,
    inner_radii: np.ndarray,
    outer_radii: np.ndarray,
    max_norms: np.ndarray,
) -> np.ndarray:
    """Compute an upper bound on each query's score in each annulus."""
    distances = _pairwise_distances(queries, pivots)
    query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
    min_distances = np.maximum(
        np.maximum(inner_radii - distances, distances - outer_radii), 0
    )
    squared_norm_sums = query_norms**2 + max_norms**2
    upper_bounds = np.minimum(
        (squared_norm_sums - min_distances**2) / 2,
        queries @ pivots.T + query_norms * outer_radii,
    )
    return upper_bounds + ROUNDING_TOLERANCE * (squared_norm_sums + distances**2)


def _keys(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Encode (nearest pivot, distance) as complex numbers, which NumPy sorts lexicographically."""
    nearest = _pairwise_distances(points, pivots).argmin(axis=1)
    return nearest + 1j * np.linalg.norm(points - pivots[nearest], axis=1)


def _fit_centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    unique_indices = np.sort(np.unique(sample, axis=0, return_index=True)[1])
    centroids = sample[unique_indices[:n_clusters]]
    for _ in range(KMEANS_ITERATIONS):
        nearest = _pairwise_distances(sample, centroids).argmin(axis=1)
        centroids = np.array(
            [sample[nearest == cluster].mean(axis=0) for cluster in np.unique(nearest)]
        )
    return centroids


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_norm_sums = (points**2).sum(axis=1, keepdims=True) + (pivots**2).sum(axis=1)
    return np.sqrt(np.maximum(squared_norm_sums - 2 * points @ pivots.T, 0))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Convert vectors to a matrix, zero-padding or truncating each to ``n_dims`` components.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    has_value = np.arange(lengths.max(initial=n_dims)) < lengths[:, None]
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix[:, :n_dims]


def _lookup_by_cell(values: np.ndarray) -> Column:
    return F.lit(values.astype(np.int64))[F.col("cell")]
