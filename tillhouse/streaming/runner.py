"""Write a stream to a warehouse with exactly-once semantics.

Rows can arrive arbitrarily late, so a watermark could never safely evict state. The jobs keep their
state in warehouse tables instead, where it is committed atomically with their output and can be read
by any batch job.
"""

from collections.abc import Callable
from contextlib import suppress
from math import inf

from pyspark.sql import DataFrame

from tillhouse.sources.inputs import no_rows
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.warehouse import FRESH_START, ConcurrentCommitError, Warehouse

StageBatch = Callable[[Warehouse, DataFrame], None]


def run_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    stage_batch: StageBatch,
    trigger_interval: str | None = None,
) -> Warehouse:
    """Stage each micro-batch's changes with ``stage_batch`` and commit them with the batch id.

    Spark may replay the last micro-batch after a restart; the committed batch id makes this idempotent.
    The stream stops once all available data is processed, unless ``trigger_interval``, such as
    ``"1 minute"``, is set to keep polling for files. Returns the latest warehouse version.
    """
    batch_id_key = f"{name}_batch"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # On a commit conflict, retry the batch on top of the other job's version.
        while batch_id > (snapshot := warehouse.latest()).marks.get(batch_id_key, -inf):
            with scratch_scope(snapshot.spark), suppress(ConcurrentCommitError):
                stage_batch(snapshot, batch_df)
                snapshot.commit(marks={batch_id_key: batch_id})

    checkpoint_dir = (
        f"{warehouse.folder}/streams/{name}-{warehouse.marks.get(FRESH_START, 0)}"
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    writer.start().awaitTermination()
    # If no files have arrived yet, an empty batch with id -1 creates the job's tables.
    process_batch(no_rows(warehouse.spark, stream_df.schema.toNullable().toDDL()), -1)
    return warehouse.latest()
