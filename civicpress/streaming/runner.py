"""Run streaming queries that write to a workspace with exactly-once semantics.

None of the jobs sets a watermark: a late row must still update the result, and a future-dated row
must not cause others to be dropped. State therefore grows with the number of keys, and is stored
in RocksDB rather than on the heap.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from civicpress.session import session_conf
from civicpress.sinks.versions import Version, VersionedFolder
from civicpress.storage import Location
from civicpress.workspace import Workspace

BATCH_BYTES = 64 * 2**30

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchWriter = Callable[[DataFrame, Workspace], None]


class KeyedTableSpec(NamedTuple):
    """The name and upsert key columns of a table maintained by a streaming job."""

    name: str
    keys: list[str]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` within a ``with`` block, preserving lineage and leaving no files."""
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


def read_inbox(
    folder: Location, schema: StructType | str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream existing and new Parquet files from ``folder`` and its subfolders.

    A backlog is processed in batches of about ``batch_bytes``, each committed before the next.
    """
    reader = folder.spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(folder.path, recursiveFileLookup=True)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(10) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class Streams:
    """Starts streaming queries with a shared workspace and trigger.

    By default a job processes the available data and stops; pass ``{"processingTime": "5 minutes"}``
    as the ``trigger`` to keep it running. A restarted job resumes from its checkpoint.

    Spark cannot repartition streaming state, so the partition count is fixed on the first run.
    Set it with ``partitions``; it defaults to the session's shuffle partition count if that was
    set explicitly, otherwise to one partition per core.
    """

    workspace: Workspace
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )
    partitions: int | None = None
    batch_bytes: int = BATCH_BYTES

    def start(
        self,
        name: str,
        stream: DataFrame,
        write_batch: BatchWriter,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``write_batch`` with each micro-batch and a workspace labelled for that batch.

        Spark retries the last batch after a failure; the label makes table writes idempotent.
        For stateful streams, ``write_batch`` must read the whole batch exactly once, even on retry.
        """
        root = self.workspace.root

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            session = batch_df.sparkSession
            query_id = session.sparkContext.getLocalProperty("sql.streaming.queryId")
            write_batch(
                batch_df,
                Workspace.at(session, root.path).labelled(f"{query_id}:{batch_id}"),
            )

        with session_conf(stream.sparkSession, self._conf(stream.sparkSession)):
            return (
                stream.writeStream.outputMode(output_mode)
                .option("checkpointLocation", (root / "checkpoints" / name).path)
                .trigger(**self.trigger)
                .foreachBatch(process_batch)
                .start()
            )

    def _conf(self, spark: SparkSession) -> dict[str, str]:
        defaults = {
            **_STATE_STORE_CONF,
            _SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism),
        }
        missing_conf = {
            key: value
            for key, value in defaults.items()
            if not spark.conf.get(key, None)
        }
        return (
            {**missing_conf, _SHUFFLE_PARTITIONS_KEY: str(self.partitions)}
            if self.partitions
            else missing_conf
        )

    def upsert(
        self, table_spec: KeyedTableSpec, aggregate: DataFrame
    ) -> StreamingQuery:
        """Upsert a streaming aggregate into a keyed table, writing only the updated groups."""

        def write_batch(batch_df: DataFrame, workspace: Workspace) -> None:
            table = workspace.keyed_table(*table_spec)
            _write_or_drain(batch_df, table, table.upsert)

        return self.start(table_spec.name, aggregate, write_batch, "update")

    def append(self, name: str, stream: DataFrame) -> StreamingQuery:
        """Append a stream to a partitioned table."""

        def write_batch(batch_df: DataFrame, workspace: Workspace) -> None:
            table = workspace.partitioned_table(name)
            _write_or_drain(batch_df, table, table.append)

        return self.start(name, stream, write_batch)

    def quarantine(self, name: str, rejected: DataFrame) -> StreamingQuery:
        """Append a stream of rejected input to a quarantine log."""

        def write_batch(batch_df: DataFrame, workspace: Workspace) -> None:
            workspace.quarantine_log(name).append(batch_df)

        return self.start(f"quarantine_{name}", rejected, write_batch)


def _write_or_drain(
    batch_df: DataFrame, table: VersionedFolder, write: Callable[[DataFrame], Version]
) -> None:
    """Write a batch or, if already written, drain it to a no-op sink so Spark commits its state."""
    if table.has_label():
        batch_df.write.save(format="noop", mode="append")
    else:
        write(batch_df)
