"""Current tables kept by Structured Streaming from landed extract files.

Extract files land in a folder, one or more files per load.  A streaming query
reads them as they arrive and appends their rows to a log, without keeping
state: each micro-batch writes its own folder ``batch=<id>``, overwritten if
the batch is replayed, so every row is in the log once.  Progress lives in the
query's checkpoint, so a restarted query resumes after the last committed
batch.

Which loads count is decided when the current table is read: per key, the row
of the greatest load that is marked completed by then.  A load that lands
before it is marked completed therefore isn't lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.loads import counting_rows, latest_per_key


def append_stream(
    spark: SparkSession, landing: str, schema: StructType, log: str, checkpoint: str, files_per_batch: int
) -> None:
    """Append the rows of every file now in ``landing`` to ``log``, then stop."""
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    query = (
        rows.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_table(spark: SparkSession, log: str, key: str, load_runs: DataFrame, columns: list[str]) -> DataFrame:
    """Per key, the logged row of the greatest counting load."""
    return latest_per_key(counting_rows(spark.read.parquet(log), load_runs), [key]).select(*columns)
