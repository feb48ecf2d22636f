"""Ingesting extract files as they arrive.

Rows of ``source_files`` land as Parquet files in a folder; a streaming
query picks them up, judges each file in its micro-batch, and writes per
batch: the quarantined files, the per-load file report and the records of
accepted files with all their fields.  Every output of batch ``n`` goes to its own
``batch=<n>`` folder and is overwritten if the batch is replayed, and the
checkpoint records which files were read, so each file counts exactly once,
also across restarts.

The raw extract tables are published from the log of records: per key, the
record of the greatest counting load (then the later file and element), with
every field as a column of the type that its values need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators import extract_loads, typed_loads
from tallyhouse.operators.loads import LOAD_ID, completed_loads
from tallyhouse.sources import extracts

FILES_PER_BATCH = 10


def ingest(
    spark: SparkSession, landing: str, schema: StructType, work: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Run the ingest stream over every file now in ``landing``, then stop."""
    work = work.rstrip("/")
    files = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        judged = extracts.judge_files(batch).persist()
        out = f"batch={batch_id}"
        extracts.quarantine(judged).write.mode("overwrite").parquet(f"{work}/quarantine/{out}")
        extracts.file_report(judged).write.mode("overwrite").parquet(f"{work}/report/{out}")
        elements = extracts.accepted_elements(judged).select("file_id", LOAD_ID, "entity", "pos", "e")
        elements.write.mode("overwrite").parquet(f"{work}/records/{out}")
        judged.unpersist()

    query = (
        files.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def report(spark: SparkSession, work: str) -> DataFrame:
    """Per (entity, load): accepted and rejected files and records, over every batch so far."""
    log = spark.read.parquet(f"{work.rstrip('/')}/report")
    return log.groupBy("entity", LOAD_ID).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("files_accepted", "files_rejected", "records")]
    )


def raw_table(spark: SparkSession, work: str, entity: str, load_runs: DataFrame) -> DataFrame:
    """Current raw records of ``entity`` from accepted files of counting loads, declared fields only."""
    records = spark.read.parquet(f"{work.rstrip('/')}/records").where(F.col("entity") == entity)
    return extract_loads.latest_records(records, load_runs, entity)


def publish_tables(spark: SparkSession, work: str, load_runs: DataFrame) -> None:
    """Publish the three raw tables as ``landed_<entity>``, all in one step."""
    records = spark.read.parquet(f"{work.rstrip('/')}/records").join(completed_loads(load_runs), LOAD_ID, "left_semi")
    typed_loads.publish_typed(records, typed_loads.type_changes(records), "landed")
