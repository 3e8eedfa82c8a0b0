"""Full-refresh outputs: landing tables, marts, feeds and datasets."""

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, regexp_extract
from pyspark.sql.types import StructType

from civicpress.operators.quality import check_not_null, check_unique
from civicpress.sinks.versions import Version, VersionedFolder
from civicpress.storage import Location


class Snapshot(VersionedFolder):
    """An output in which each version contains the full dataset."""

    def prepare(
        self, df: DataFrame, primary_key: str | None = None, **options
    ) -> Version:
        """Stage the next version, which is not visible to readers until ``commit`` is called.

        The primary key is recorded when the output is created and carried over to later versions.
        ``options`` are passed to the file format's writer.
        """
        latest = self.latest()
        staged_version = self._write(df, latest, "all", **options)
        return replace(
            staged_version, primary_key=latest.primary_key if latest else primary_key
        )

    def replace(
        self, df: DataFrame, primary_key: str | None = None, **options
    ) -> Version:
        """Replace all rows."""
        if self.has_label():
            return self.current()
        return self.commit(self.prepare(df, primary_key, **options))

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the latest version as of this call, using ``schema`` or else the stored schema."""
        current = self.current()
        return self._read(current.parts.values(), schema or current.schema)

    def read_versions(
        self, versions: Iterable[Version], schema: StructType | str
    ) -> DataFrame:
        """Read several versions into one DataFrame, adding a ``version`` number column."""
        df = self._read(
            [path for version in versions for path in version.parts.values()], schema
        )
        version_number = regexp_extract("_metadata.file_path", r".*/v(\d+)-\w+/", 1)
        return df.withColumn("version", version_number.cast("bigint"))

    def prepare_parts(
        self, df: DataFrame, shown: Collection[str], columns: Sequence[str]
    ) -> tuple[Version, Callable[[str], DataFrame]]:
        """Stage rows partitioned by ``part``, exposing only ``columns`` of ``shown`` partitions.

        Returns the version to ``commit`` and a function that reads any partition with all its
        columns. This lets a job quarantine rows in a single write, without recomputing them or
        copying the remaining rows.
        """
        observation = Observation()
        observed_df = df.observe(
            observation, count_if(col("part").isin(*shown)).alias("rows")
        )
        staged_version = self.prepare(observed_df, partition_by="part")
        folder = staged_version.parts["all"]
        parts = {
            partition_dir.name.removeprefix("part="): f"{folder}/{partition_dir.name}"
            for partition_dir in (self.location / folder).glob("part=*")
        }

        def read_partition(name: str) -> DataFrame:
            return self._read(
                [parts[name]] if name in parts else [], df.drop("part").schema
            )

        version = replace(
            staged_version,
            parts={name: path for name, path in parts.items() if name in shown},
            columns=df.select(*columns).schema.jsonValue(),
            rows=observation.get["rows"],
        )
        return version, read_partition


class Publication(Snapshot):
    """A snapshot with an index file at a fixed ``address``.

    The index is a manifest for maps and portals that poll and cannot list folders. It lists the
    latest version's files by relative path and is replaced atomically once they are fully written.
    """

    @property
    def address(self) -> Location:
        return self.location / "index.json"

    def commit(self, version: Version) -> Version:
        return self._announce(super().commit(version))

    def replace(
        self, df: DataFrame, primary_key: str | None = None, **options
    ) -> Version:
        if self.has_label():
            # The run may have been interrupted after committing but before updating the index.
            return self._announce(self.current())
        return super().replace(df, primary_key, **options)

    def read_announced(self) -> DataFrame:
        """Read the files currently listed in the index, as an external consumer would."""
        index = json.loads(self.address.read_text())
        return self._read(index["files"], StructType.fromJson(index["columns"]))

    def _announce(self, version: Version) -> Version:
        files = [
            f"{folder}/{file.name}"
            for folder in version.parts.values()
            for file in (self.location / folder).glob("part-*")
        ]
        index = {
            "version": version.number,
            "rows": version.rows,
            "primary_key": version.primary_key,
            "columns": version.columns,
            "files": files,
        }
        self.address.replace_text(json.dumps(index))
        return version


class RefusedPublication(ValueError):
    """The data would break downstream consumers, so nothing was published."""


class IncompatibleSchemaError(RefusedPublication):
    """A published column is missing or its type has changed."""


class KeyConstraintError(RefusedPublication):
    """A key is null or duplicated."""


def check_column_types(df: DataFrame, published: Version | None) -> None:
    """Raise if ``df`` drops a published column or changes its type. New columns are allowed."""
    new_types = dict(df.dtypes)
    breaking_changes = [
        f"{field.name} from {field.dataType.simpleString()} to {new_types.get(field.name, 'missing')}"
        for field in (published.schema if published else [])
        if new_types.get(field.name) != field.dataType.simpleString()
    ]
    if breaking_changes:
        raise IncompatibleSchemaError(f"would change {', '.join(breaking_changes)}")


def check_keys(
    df: DataFrame, primary_key: str | None, unique_on: Sequence[str] = ()
) -> None:
    """Raise on null or duplicate primary keys, or on duplicate ``unique_on`` combinations."""
    if primary_key is not None:
        if not check_not_null(df, [primary_key]).isEmpty():
            raise KeyConstraintError(f"{primary_key} is null in some rows")
        if not check_unique(df, [primary_key]).isEmpty():
            raise KeyConstraintError(f"{primary_key} repeats")
    if unique_on and not check_unique(df, unique_on).isEmpty():
        raise KeyConstraintError(f"({', '.join(unique_on)}) repeats")


def publish_snapshot(
    df: DataFrame,
    target: Snapshot,
    primary_key: str | None = None,
    unique_on: Sequence[str] = (),
    enforce_key: bool = True,
) -> Version:
    """Create or overwrite a dataset, rejecting breaking changes.

    The primary key is the one recorded at creation; with ``enforce_key`` it must be non-null and
    unique. The ``unique_on`` columns are nullable but must be unique together. Validation rescans
    ``df``, so pass a materialized table.
    """
    published = target.latest()
    check_column_types(df, published)
    key = published.primary_key if published else primary_key
    if key is not None and key not in df.columns:
        raise KeyConstraintError(f"there is no column {key}")
    check_keys(df, key if enforce_key else None, unique_on)
    return target.replace(df, key)


def materialize(
    df: DataFrame, table: Snapshot | None = None, view: str | None = None
) -> DataFrame:
    """Write ``df`` to ``table``, register it as a temporary ``view``, or both.

    If a table is given, the result reads from it so downstream steps do not recompute ``df``.
    """
    if table is not None:
        table.replace(df)
        df = table.read()
    if view is not None:
        df.createOrReplaceTempView(view)
    return df
