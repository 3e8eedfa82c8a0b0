"""Streaming job that ingests landed registry files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline
from pyspark.sql.streaming import StreamingQuery

from civicpress.functions.keys import fingerprint
from civicpress.operators.aggregates import deduplicate_stream
from civicpress.plans.landing.registry_updates import UPDATE_SCHEMA
from civicpress.session import run_concurrently
from civicpress.sources.json_files import with_json_records
from civicpress.streaming.runner import KeyedTableSpec, Streams, cached
from civicpress.workspace import Workspace

LEDGER = KeyedTableSpec("registry_file_ledger", ["digest"])
RECORDS = "registry_file_records"


def ingest_registry_files(files: DataFrame, streams: Streams) -> list[StreamingQuery]:
    """Load files into ``RECORDS``, deduplicated by content, and track all files in ``LEDGER``.

    Content digests are tracked in streaming state, so no batch reads either table. Each distinct
    malformed file is quarantined once. Files from other sources are ignored.
    """

    def write_batch(batch_df: DataFrame, workspace: Workspace) -> None:
        with cached(with_json_records(batch_df, f"struct<{UPDATE_SCHEMA}>")) as parsed:
            records = parsed.filter("is_good").select("digest", inline("records"))
            malformed = parsed.filter("NOT is_good").select("file_id", "body")
            run_concurrently(
                workspace.spark,
                partial(workspace.partitioned_table(RECORDS).append, records),
                partial(
                    workspace.quarantine_log("streamed_registry_files").append,
                    malformed,
                ),
            )

    registry_files = files.filter("source_name = 'registry'").withColumn(
        "digest", fingerprint("body")
    )
    ledger = (
        with_json_records(registry_files, "struct<>")
        .groupBy("digest")
        .agg(
            F.min("file_id").alias("file_id"),
            F.min("landed_at").alias("first_landed"),
            count("*").alias("copies"),
            F.max("is_good").alias("is_good"),
            expr("max(if(is_good, size(records), 0L)) AS records"),
        )
    )
    return [
        streams.start(
            RECORDS, deduplicate_stream(registry_files, "digest"), write_batch
        ),
        streams.upsert(LEDGER, ledger),
    ]
