"""Hash-based training samples whose size is bounded regardless of the input size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalpanel.llm.columns import column
from vitalpanel.sources.scratch import checkpointed

# The prefilter passes 2 * max_rows plus this many rows on average, to avoid undersampling.
OVERSAMPLE_ROWS = 100


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` distinct rows with the lowest hashes, or all if there are fewer.

    Rows are deduplicated so that duplicates cannot dominate the sample. The result does not depend
    on the partitioning, and is checkpointed because training makes many passes over it.
    """
    row_hash = F.xxhash64(*map(column, df.columns))
    return checkpointed(
        prefilter_by_hash(df, max_rows).orderBy(row_hash).limit(max_rows)
    )


def prefilter_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Filter by row hash down to about twice ``max_rows`` distinct rows.

    Without this, every partition would send ``max_rows`` rows to the one task taking the sample.
    """
    row_hash = F.xxhash64(*map(column, df.columns))
    [n_distinct] = df.agg(F.approx_count_distinct(row_hash)).first()
    fraction = (2 * max_rows + OVERSAMPLE_ROWS) / max(n_distinct, 1)
    return df.filter(row_hash / 2.0**64 + 0.5 <= fraction).distinct()
