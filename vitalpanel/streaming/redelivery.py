"""Deduplication of messages that a feed delivers more than once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_messages(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate messages by ID, however late duplicates arrive. Keeps one state entry per ID.

    Streaming deduplication shuffles its input without partial aggregation, so a heavily duplicated
    message would skew one task. Each task therefore deduplicates its Arrow batches before the shuffle.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        [id_column]
    )
