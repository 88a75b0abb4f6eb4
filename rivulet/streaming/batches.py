"""Streams handled one micro-batch at a time, each as a batch DataFrame."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rivulet.session import ensure_checkpoint_dir


def start_batches(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: str = "available_now") -> StreamingQuery:
    """Call ``process(batch, batch_id)`` for every micro-batch.

    After a failure a micro-batch may be processed again under the same id, so
    ``process`` must overwrite what it wrote for that id.
    """
    ensure_checkpoint_dir(stream.sparkSession)
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    w = w.trigger(availableNow=True) if trigger == "available_now" else w.trigger(processingTime=trigger)
    return w.start()
