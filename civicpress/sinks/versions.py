"""Versioned outputs with atomic commits.

Data is always written to a new subfolder. It becomes visible when a small, numbered commit file
referencing that subfolder is created in ``_versions``. An interrupted run therefore leaves the
last version readable, and a job can read the same output it is overwriting. Previous versions are
retained. Each output supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civicpress.sinks.files import write_csv_snapshot, write_json_feed, write_table
from civicpress.sources.csv_files import read_csv_snapshot
from civicpress.sources.json_files import read_json_array
from civicpress.storage import Location

log = logging.getLogger(__name__)


class FileFormat(NamedTuple):
    """A pair of functions to write a folder of files and read such folders with a given schema."""

    write: Callable[..., int]
    read: Callable[[SparkSession, list[str], StructType | str], DataFrame]


PARQUET = FileFormat(
    write_table, lambda spark, paths, schema: spark.read.schema(schema).parquet(*paths)
)
JSON_ARRAYS = FileFormat(write_json_feed, read_json_array)
CSV = FileFormat(write_csv_snapshot, read_csv_snapshot)
HEADERLESS_CSV = FileFormat(
    partial(write_csv_snapshot, header=False), partial(read_csv_snapshot, header=False)
)


class NeverWritten(FileNotFoundError):
    """The output has no committed version yet."""


@dataclass(frozen=True)
class Version:
    """Metadata for one version of an output.

    ``parts`` maps part names to their subfolders. ``rows`` and ``bytes`` count the data written by
    this version. ``label`` identifies the run or batch that created it.
    """

    number: int
    parts: dict[str, str]
    columns: dict
    rows: int
    bytes: int
    label: str | None = None
    primary_key: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)


def _read_version(commit_file: Location) -> Version:
    return Version(**json.loads(commit_file.read_text()))


@dataclass(frozen=True)
class VersionedFolder:
    """A folder with numbered versions.

    If ``label`` is set, a write is skipped when the latest version already has that label. This
    makes retrying the last step of an interrupted run or stream idempotent.
    """

    location: Location
    file_format: FileFormat = PARQUET
    label: str | None = None

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none.

        Version numbers are contiguous, so this uses exponential search instead of listing files.
        """
        last_found, step = 0, 1
        while self._record(last_found + step).exists():
            last_found, step = last_found + step, 2 * step
        while step := step // 2:
            if self._record(last_found + step).exists():
                last_found += step
        return _read_version(self._record(last_found)) if last_found else None

    def current(self) -> Version:
        """Return the latest committed version, or raise ``NeverWritten``."""
        latest = self.latest()
        if latest is None:
            raise NeverWritten(f"nothing has been written to {self.location.path}")
        return latest

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        return [
            _read_version(file) for file in (self.location / "_versions").glob("*.json")
        ]

    def last_run_time(self) -> datetime | None:
        """Return the latest run time across all versions, assuming the labels are run times."""
        label = max((version.label or "" for version in self.history()), default="")
        return datetime.fromisoformat(label) if label else None

    def commit(self, version: Version) -> Version:
        """Make a staged version visible. Fails if another writer already committed its number."""
        self._record(version.number).create_text(json.dumps(asdict(version)))
        log.info(
            "%s: version %d, %d rows and %d bytes written",
            self.location.path,
            version.number,
            version.rows,
            version.bytes,
        )
        return version

    def has_label(self) -> bool:
        """Return whether the latest version has this label, in which case writes are skipped."""
        latest = self.latest() if self.label is not None else None
        return latest is not None and latest.label == self.label

    def _record(self, version_number: int) -> Location:
        return self.location / "_versions" / f"{version_number:010}.json"

    def _next_folder(self, latest: Version | None) -> tuple[int, Location]:
        version_number = latest.number + 1 if latest else 1
        return version_number, self.location / f"v{version_number}-{uuid4().hex[:12]}"

    def _write(
        self, df: DataFrame, latest: Version | None, part: str, **options
    ) -> Version:
        """Write ``df`` as the only part of the version after ``latest``, without committing it."""
        version_number, folder = self._next_folder(latest)
        row_count = self.file_format.write(df, folder.path, **options)
        return Version(
            version_number,
            {part: folder.name},
            df.schema.jsonValue(),
            row_count,
            folder.size(),
            self.label,
        )

    def _read(self, folders: Iterable[str], schema: StructType | str) -> DataFrame:
        paths = [(self.location / folder).path for folder in folders]
        return self.file_format.read(self.location.spark, paths, schema)
