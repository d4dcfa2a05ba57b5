"""Starting a streaming query with the storepulse conventions."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, processing_time: str | None = None,
          table: str | None = None) -> StreamingQuery:
    """Start ``writer`` with a checkpoint; without ``processing_time`` it runs
    until the available input is consumed."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.toTable(table) if table else writer.start()


def run_available(writer: DataStreamWriter, checkpoint: str, table: str | None = None) -> None:
    """Process all available input, then stop; raises if the query fails."""
    query = start(writer, checkpoint, table=table)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
