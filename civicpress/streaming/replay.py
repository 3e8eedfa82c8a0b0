"""Replay a stored table through a streaming job to test the job on real data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from civicpress.storage import Location, new_scratch_folder
from civicpress.streaming.jobs import Job
from civicpress.streaming.runner import Streams, await_all, read_inbox
from civicpress.workspace import Workspace

_MIN_PARTITION_BYTES = 2**18
_MAX_PARTITION_BYTES = 2**30


def replay(df: DataFrame, job: Job, num_batches: int = 3) -> Workspace:
    """Split the rows into batches, run the job on each, and return its workspace.

    Rows are assigned round-robin to simulate worst-case out-of-order arrival. The job stops
    after each batch and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    workspace = Workspace.at(spark, None)
    staging_dir = new_scratch_folder(spark, "deliveries")
    inbox = workspace.root / "inbox"
    batch_id = monotonically_increasing_id() % num_batches
    df.withColumn("delivery", batch_id).write.parquet(
        staging_dir.path, partitionBy="delivery"
    )
    batch_dirs = staging_dir.glob("delivery=*")
    if not batch_dirs:
        batch_dirs = [staging_dir / "empty"]
        df.write.parquet(batch_dirs[0].path)

    inbox.make_folder()
    stream = read_inbox(inbox, df.schema)
    streams = Streams(workspace, partitions=_choose_partition_count(staging_dir))
    for index, batch_dir in enumerate(batch_dirs):
        batch_dir.rename(inbox / str(index))
        await_all(job(stream, streams))
    return workspace


def _choose_partition_count(input_dir: Location) -> int:
    """Use one partition per core, unless that would make partitions too small or too large."""
    total_bytes = input_dir.size()
    cores = input_dir.spark.sparkContext.defaultParallelism
    return max(
        min(cores, total_bytes // _MIN_PARTITION_BYTES),
        total_bytes // _MAX_PARTITION_BYTES,
        1,
    )
