"""Single-pass Poisson bootstrap intervals for the coefficients, without replicating rows.

Each row gets a Poisson(1) weight in each resample (Hanley and MacGibbon, 2006). Weights are derived
from the row key, so they are deterministic across task retries and repartitioning.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from math import e, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalpanel.columns import SEED
from vitalpanel.functions.syntax import double, aliased_exprs
from vitalpanel.regression.elastic_net import DEFAULT_NET, ElasticNet
from vitalpanel.regression.features import NORMALISED_FEATURES, TERMS
from vitalpanel.regression.linear import NoTrainingRows
from vitalpanel.regression.moments import Moments
from vitalpanel.sources.tables import create_small_table

RESAMPLES = 200
# Small enough for a block's weights to fit in the CPU cache.
ROWS_PER_BLOCK = 128
INTERVAL_SCHEMA = (
    "term string, coefficient double, lower_bound double, upper_bound double"
)


def bootstrap_intervals(
    train_df: DataFrame,
    key_column: str = "record_id",
    estimator: ElasticNet = DEFAULT_NET,
    resamples: int = RESAMPLES,
    confidence_level: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return each model term's point estimate and percentile bootstrap confidence interval."""
    fits = estimator.solve(
        _resampled_moments(train_df, NORMALISED_FEATURES, key_column, resamples, seed)
    )
    tail_probability = (1 - confidence_level) / 2
    bounds = np.quantile(fits[1:], [tail_probability, 1 - tail_probability], axis=0)
    rows = zip([*TERMS, "intercept"], fits[0], *bounds, strict=True)
    return create_small_table(train_df.sparkSession, rows, INTERVAL_SCHEMA)


def _resampled_moments(
    df: DataFrame, features: Sequence[str], key_column: str, resamples: int, seed: int
) -> Moments:
    """Compute the moments of the original sample, followed by those of each non-empty resample."""
    # Shift the values by a reference row to keep the sums of products numerically stable.
    origin = df.select(*features, "label").first()
    if origin is None:
        raise NoTrainingRows
    shifted_exprs = {
        name: f"{name} - {double(value)}" for name, value in origin.asDict().items()
    }
    totals_df = (
        df.select(
            *aliased_exprs(key_hash=f"xxhash64({seed}L, {key_column})", **shifted_exprs)
        )
        .mapInArrow(
            partial(_sum_products, resamples, len(origin)), "place long, total double"
        )
        .groupBy("place")
        .agg(*aliased_exprs(total="sum(total)"))
    )
    sums = np.array([total for _, total in sorted(totals_df.collect())]).reshape(
        1 + resamples, -1
    )
    sums = sums[sums[:, 0] > 0]
    raw = Moments.unpack(sums / sums[:, :1])
    covariance = raw.covariance - raw.mean[:, :, None] * raw.mean[:, None, :]
    return Moments(sums[:, 0], raw.mean + np.array(origin), covariance)


def _sum_products(
    resamples: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's weighted sums of pairwise products of ``[1, *variables]``.

    The sums are ordered as ``Moments.unpack`` expects.
    """
    row_indices, col_indices = np.triu_indices(1 + width)
    sums = np.zeros((1 + resamples, len(row_indices)))
    poisson_lookup = _poisson_table()
    for batch in batches:
        hashes, *values = (column.to_numpy() for column in batch.columns)
        augmented_matrix = np.column_stack([np.ones(len(batch)), *values])
        for start in range(0, len(batch), ROWS_PER_BLOCK):
            block = slice(start, start + ROWS_PER_BLOCK)
            products = (
                augmented_matrix[block, row_indices]
                * augmented_matrix[block, col_indices]
            )
            sums[0] += products.sum(axis=0)
            sums[1:] += (
                poisson_lookup.take(_random_words(hashes[block], resamples)).T
                @ products
            )
    yield pa.record_batch({"place": np.arange(sums.size), "total": sums.ravel()})


def _poisson_table() -> np.ndarray:
    """Build an inverse-CDF lookup table from uniform 16-bit integers to Poisson(1) counts."""
    cdf = np.cumsum([1 / (e * factorial(count)) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(float)


def _random_words(seeds: np.ndarray, count: int) -> np.ndarray:
    """Draw ``count`` uniform uint16s per seed with SplitMix64 (Steele, Lea and Flood, 2014)."""
    offsets = np.arange(1, (count + 3) // 4 + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = seeds.view(np.uint64)[:, None] + offsets
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (state ^ (state >> np.uint64(31))).view(np.uint16)[:, :count]
