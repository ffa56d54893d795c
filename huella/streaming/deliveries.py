"""Apply new Climate Trace deliveries to the warehouse as they land.

Deliveries are Parquet files in the ``ct_source_emissions`` layout dropped
into an inbox folder. A Structured Streaming file source picks up each new
file once (its checkpoint records the files already taken); every
micro-batch is handed to :func:`huella.plans.loads.apply_delivery` per
delivery number it contains. Because applying rows of a delivery is
idempotent, a micro-batch replayed after a failure leaves the warehouse
unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from huella import schemas
from huella.constants import COUNTRY
from huella.plans.loads import Audit, Warehouse, apply_delivery
from huella.sources.staging import stage_climate_trace


def delivery_stream(spark: SparkSession, inbox: str, max_files: int | None = None) -> DataFrame:
    """New delivery rows of the inbox, with their file positions."""
    reader = spark.readStream.schema(schemas.CT_SOURCE_EMISSIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = reader.parquet(inbox)
    return rows.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))


def apply_batch(warehouse: Warehouse, country: str = COUNTRY):
    """The foreachBatch function: stage the batch's country rows per delivery."""
    def run(batch: DataFrame, batch_id: int) -> None:
        staged = stage_climate_trace(batch, country)
        numbers = sorted(r[0] for r in staged.select("load_no").distinct().collect())
        audit = Audit(warehouse, "STREAM", f"delivery_stream batch {batch_id}")
        for load_no in numbers:
            apply_delivery(warehouse, staged, load_no, audit=audit,
                           read=batch.filter(F.col("load_no") == load_no).count())
    return run


def start(spark: SparkSession, inbox: str, warehouse_dir: str, checkpoint_location: str,
          available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Start applying deliveries; ``available_now`` processes what is there and stops."""
    wh = Warehouse(spark, warehouse_dir)
    writer = (delivery_stream(spark, inbox, max_files).writeStream
              .foreachBatch(apply_batch(wh))
              .option("checkpointLocation", checkpoint_location))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="1 minute")
    return writer.start()
