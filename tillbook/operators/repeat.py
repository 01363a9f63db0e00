"""Row replication for repeat counts that may be far too large for a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence


def repeat_rows(
    rows: DataFrame, times: Column, name: str, chunk: int = 100_000
) -> DataFrame:
    """Repeat each row `times` times, adding a 1-based index column called `name`.

    Each row's first chunk of indices is generated without a shuffle. Only the remaining chunks are
    repartitioned across all cores.
    """
    counted_df = rows.withColumn("_times", times.cast("long")).filter(col("_times") > 0)
    extra_chunks_df = (
        counted_df.filter(col("_times") > chunk)
        .withColumn(
            "_done", explode(sequence(lit(chunk), col("_times") - 1, lit(chunk)))
        )
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *rows.columns, "_done"
        )
    )
    indices = sequence(col("_done") + 1, least(col("_done") + chunk, "_times"))
    chunks_df = counted_df.withColumn("_done", lit(0)).unionByName(extra_chunks_df)
    return chunks_df.select(*rows.columns, explode(indices).alias(name))
