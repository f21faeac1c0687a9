"""Exact deduplication of a stream."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, no matter how late they arrive.

    There is no watermark, so the state store retains every distinct row: select only the key
    columns first. Spark's streaming deduplication has no map-side step and would shuffle all copies
    of a hot key to one task, so rows are first deduplicated within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    # The state store compares rows bytewise; adding zero normalises -0.0 to 0.0.
    normalised_floats = {
        name: col(name) + 0
        for name, dtype in stream.dtypes
        if dtype in ("float", "double")
    }
    return (
        stream.mapInArrow(deduplicate_batches, stream.schema)
        .withColumns(normalised_floats)
        .dropDuplicates()
    )
