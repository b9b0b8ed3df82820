"""Landed web-event files to the staged event table, exactly once.

The file source reads new files as they land, with the declared raw schema;
staging is the same function the batch path uses.  Progress and the files
already written are recorded in the checkpoint folder and in the sink's
commit log, so a query stopped at any point and started again with the same
checkpoint resumes where it stopped: no landed row is lost or written twice,
and re-sent copies inside the files stay as they landed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.staging import stage_web_events
from touchline.schemas import RAW


def ingest_web_events(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream from ``landing`` (a folder or a glob) into ``target``.

    ``available_now`` processes everything landed so far, in as many
    micro-batches as ``max_files_per_trigger`` asks for, then stops; otherwise
    the stream keeps running on ``processing_time``.
    """
    reader = spark.readStream.schema(RAW["ga4_event"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    staged = stage_web_events(reader.parquet(landing))
    writer = (
        staged.writeStream.format("parquet")
        .outputMode("append")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
