"""Starting stream queries with checkpoints, and exactly-once batch sinks.

Every query keeps its progress in a checkpoint folder, so a restarted query
resumes where the last committed micro-batch ended. Sinks written through
``foreachBatch`` put each micro-batch in its own ``batch_id=N`` folder and
overwrite only that folder, so a replayed batch replaces its own output
instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Flush interval of continuously running publishers.
DEFAULT_INTERVAL = "10 seconds"


def _with_trigger(writer, trigger: str | None):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_file_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                    trigger: str | None = None, options: dict[str, str] | None = None) -> StreamingQuery:
    """Append a stream to a file folder (exactly once through the sink log)."""
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).options(**(options or {})))
    return _with_trigger(writer, trigger).start(path)


def start_topic_sink(df: DataFrame, checkpoint: str, fmt: str = "kafka", trigger: str | None = None,
                     options: dict[str, str] | None = None) -> StreamingQuery:
    """Publish a ``value`` column to the topic that ``options`` name."""
    writer = df.writeStream.format(fmt).option("checkpointLocation", checkpoint).options(**(options or {}))
    return _with_trigger(writer, trigger).start()


def start_console_sink(df: DataFrame, checkpoint: str | None = None, trigger: str | None = None) -> StreamingQuery:
    """Print every new row."""
    writer = df.writeStream.format("console").outputMode("append").option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


def start_batch_sink(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                     output_mode: str = "append", trigger: str | None = None) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` on every micro-batch."""
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    return _with_trigger(writer, trigger).start()


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def start_complete_table(df: DataFrame, path: str, checkpoint: str,
                         trigger: str | None = None) -> StreamingQuery:
    """Write the complete result of a streaming aggregation after every batch.

    Each batch gets a folder of its own, so readers always find a whole result
    (:func:`read_complete_table`), also after a crash. Suited to results bounded
    by their keys (hours x terms), not by input.
    """
    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(path, batch_id))

    return start_batch_sink(df, handler, checkpoint, output_mode="complete", trigger=trigger)


def read_complete_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest result that :func:`start_complete_table` finished at ``path``."""
    results = spark.read.parquet(path)
    newest = results.select("batch_id").agg(F.max("batch_id")).first()[0]
    return results.where(F.col("batch_id").eqNullSafe(newest)).drop("batch_id")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
