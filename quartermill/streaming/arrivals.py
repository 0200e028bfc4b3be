"""Read a table as a file stream and run a handler on each micro-batch."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quartermill.sources import files
from quartermill.sources.inputs import (
    DataFolder,
    drop_corrupt_records,
    scan,
    union_scans,
    get_corrupt_records,
)
from quartermill.sources.warehouse import Warehouse

# Small row groups let Spark parallelize a batch of only a few files across all cores.
_SPLITTABLE_WRITE_OPTIONS = {"parquet.block.size": 2**20}


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger mode for a stream.

    Without ``poll_seconds``, the job processes the available input in about ``batches`` batches and returns. With it,
    the job keeps polling for new files. In both modes, batches are capped at ``max_files_per_batch``.
    """

    batches: int = 3
    max_files_per_batch: int = 1000
    poll_seconds: float | None = None

    def files_per_batch(self, file_count: int) -> int:
        if self.poll_seconds is not None:
            return self.max_files_per_batch
        return min(
            self.max_files_per_batch, max(math.ceil(file_count / self.batches), 1)
        )


def open_stream(
    data: DataFolder,
    name: str,
    warehouse: Warehouse,
    trigger_config: TriggerConfig,
    without: Sequence[str] = (),
) -> DataFrame:
    """Stream a table with its declared schema, dropping the columns in ``without``.

    Directories are streamed in place. Spark cannot stream a single-file archive, so it is split once into files in
    the warehouse and replayed from there.
    """
    streams = []
    for path, file_format in data.deliveries(name):
        if not files.is_folder(data.spark, path):
            replay_table = warehouse.table(
                f"replays/{file_format}/{'-without-'.join([name, *without])}"
            )
            if not replay_table.exists():
                raw_df = scan(data.spark.read, name, path, file_format)
                warehouse.quarantine_lines(get_corrupt_records(raw_df))
                archive_df = drop_corrupt_records(raw_df).drop(*without)
                replay_table.replace(
                    archive_df,
                    maxRecordsPerFile=math.ceil(
                        archive_df.count() / trigger_config.batches
                    ),
                    **_SPLITTABLE_WRITE_OPTIONS,
                )
            path = replay_table.folders()[0]
            file_format = "parquet"
        files_per_batch = trigger_config.files_per_batch(
            files.count_data_files(data.spark, path)
        )
        reader = data.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        streams.append(scan(reader, name, path, file_format))
    if not streams:
        raise FileNotFoundError(f"{data.path} holds no files of table {name} to stream")
    return union_scans(streams).drop(*without)


def run_stream(
    stream_df: DataFrame,
    handler: Callable[[DataFrame], None],
    warehouse: Warehouse,
    job_name: str,
    trigger_config: TriggerConfig,
) -> None:
    """Run ``handler`` on each micro-batch from ``open_stream``, resuming from the job's checkpoint in the warehouse.

    Corrupt records are quarantined instead of being passed on. The last batch is replayed after an interruption, so
    ``handler`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.quarantine_lines(get_corrupt_records(batch_df))
        handler(drop_corrupt_records(batch_df))

    is_polling = trigger_config.poll_seconds is not None
    trigger_options = (
        {"processingTime": f"{trigger_config.poll_seconds} seconds"}
        if is_polling
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.path}/checkpoints/{job_name}")
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
