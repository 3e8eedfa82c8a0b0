"""Directory layout for all job outputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from civicpress.sinks.models import SavedModel
from civicpress.sinks.snapshots import Publication, Snapshot
from civicpress.sinks.tables import KeyedTable, PartitionedTable
from civicpress.sinks.versions import CSV, JSON_ARRAYS, PARQUET, FileFormat
from civicpress.storage import Location, new_scratch_folder


@dataclass(frozen=True)
class Workspace:
    """Provides access to the outputs under a single root folder.

    ``label`` identifies the current run or batch and acts as an idempotency key. Each output
    accepts one write per label, so a labelled run can be retried without publishing duplicates.
    """

    root: Location
    label: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Workspace:
        """Return the workspace in ``folder``, or if None a new one that lasts until Spark exits."""
        return cls(
            Location(spark, folder)
            if folder
            else new_scratch_folder(spark, "workspace")
        )

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def labelled(self, label: str | None) -> Workspace:
        return replace(self, label=label)

    def _snapshot(
        self, subfolder: str, name: str, file_format: FileFormat = PARQUET
    ) -> Snapshot:
        return Snapshot(self.root / subfolder / name, file_format, self.label)

    def landing(self, name: str, file_format: FileFormat = JSON_ARRAYS) -> Snapshot:
        """Return the landing snapshot of a source's records, used as build input."""
        return self._snapshot("landing", name, file_format)

    def mart(self, name: str) -> Snapshot:
        """Return a mart table, which is stored before it is tested and published."""
        return self._snapshot("marts", name)

    def feed(self, name: str) -> Publication:
        """Return a publication of JSON arrays for a map to import."""
        return Publication(self.root / "feeds" / name, JSON_ARRAYS, self.label)

    def dataset(self, name: str) -> Publication:
        """Return a publication of CSV files for an open-data portal."""
        return Publication(self.root / "datasets" / name, CSV, self.label)

    def quarantine(self, name: str) -> Snapshot:
        """Return the snapshot of input rejected by the last run, with its raw values."""
        return self._snapshot("quarantine", name)

    def quarantine_log(self, name: str) -> PartitionedTable:
        """Return the cumulative log of input rejected by a stream or a series of merges."""
        return PartitionedTable(self.root / "quarantine" / name, label=self.label)

    def report(self, name: str) -> Snapshot:
        """Return a snapshot of test results, run logs or model quality metrics."""
        return self._snapshot("reports", name)

    def table(self, name: str) -> Snapshot:
        return self._snapshot("tables", name)

    def partitioned_table(self, name: str) -> PartitionedTable:
        return PartitionedTable(self.root / "tables" / name, label=self.label)

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.root / "tables" / name, label=self.label, keys=keys)

    def model(self, name: str) -> SavedModel:
        return SavedModel(self.root / "models" / name, label=self.label)

    def model_table(self, name: str) -> Snapshot:
        """Return a model that is stored as a table because its size grows with the data."""
        return self._snapshot("models", name)
