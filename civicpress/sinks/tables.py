"""Incrementally updated Parquet tables, with write cost proportional to the size of the change."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from civicpress.operators.aggregates import union_batches
from civicpress.operators.joins import skew_join
from civicpress.sinks.versions import Version, VersionedFolder

# The number of hash buckets bounds the size of the IN filter that a lookup pushes down to the scan.
NUM_KEY_BUCKETS = 4096


class PartitionedTable(VersionedFolder):
    """A table of named partitions that can be appended or overwritten individually."""

    def append(self, df: DataFrame) -> Version:
        """Append the rows as a new partition."""
        if self.has_label():
            return self.current()
        latest = self.latest()
        staged = self._write(df, latest, self.label or uuid4().hex)
        parts = {
            **(latest.parts if latest else {}),
            **(staged.parts if staged.rows else {}),
        }
        return self.commit(replace(staged, parts=parts))

    def replace_partitions(
        self, df: DataFrame, column: str, values: Sequence[str]
    ) -> Version:
        """Overwrite the partitions for the given string ``values`` of ``column``; keep the rest.

        A listed partition with no rows in ``df`` is cleared.
        """
        if self.has_label():
            return self.current()
        latest = self.latest()
        partitioned_df = df.withColumn("part", col(column).cast("string")).hint(
            "rebalance", "part"
        )
        staged = self._write(partitioned_df, latest, "all", partition_by="part")
        folder = staged.parts["all"]
        existing_parts = latest.parts if latest else {}
        parts = {
            name: path for name, path in existing_parts.items() if name not in values
        }
        for partition_dir in (self.location / folder).glob("part=*"):
            parts[unquote(partition_dir.name.removeprefix("part="))] = (
                f"{folder}/{partition_dir.name}"
            )
        return self.commit(replace(staged, parts=parts, columns=df.schema.jsonValue()))

    def read(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the named partitions without scanning other files."""
        current = self.current()
        folders = [
            path
            for name, path in current.parts.items()
            if names is None or name in names
        ]
        return self._read(folders, current.schema)


@dataclass(frozen=True)
class KeyedTable(VersionedFolder):
    """A merge-on-read table with upserts by key. Keys must be non-null but need not be unique.

    Each upsert is stored as a delta that supersedes earlier rows at read time. Once there are more
    than ``max_changes`` deltas, they are compacted into one, or into the base if they total at
    least half its size. Files are sorted by the key's hash bucket so that lookups can use Parquet
    data skipping.
    """

    keys: Sequence[str] = field(kw_only=True)
    max_changes: int = field(default=16, kw_only=True)

    def upsert(self, df: DataFrame, clear: DataFrame | None = None) -> Version:
        """Replace all rows for the keys in ``df``, and delete keys found only in ``clear``."""
        if self.has_label():
            return self.current()
        latest = self.latest()
        if latest is None:
            return self.commit(self._write_sorted(df, None, "base"))

        delta_df = df.select(*latest.schema.names, lit(True).alias("_present"))
        if clear is not None:
            delta_df = union_batches(delta_df, clear.select(*self.keys))
        delta_df = delta_df.withColumn("_change", lit(latest.number + 1))
        version = self._with_change(latest, delta_df)
        if len(version.parts) - 1 > self.max_changes:
            folders = (self.location / path for path in version.parts.values())
            base_bytes, *delta_bytes = (folder.size() for folder in folders)
            if 2 * sum(delta_bytes) >= base_bytes:
                version = self._write_sorted(self._resolve(version), latest, "base")
            else:
                base_version = replace(latest, parts={"base": latest.parts["base"]})
                deltas = self._changes(version)
                version = self._with_change(
                    base_version, self._not_overruled(deltas, deltas)
                )
        return self.commit(version)

    def read(self) -> DataFrame:
        return self._resolve(self.current())

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``lookup_df``."""
        keys = lookup_df.select(*self.keys).distinct()
        buckets = [
            bucket for (bucket,) in keys.select(self._slot()).distinct().collect()
        ]
        bucket_filter = f"_slot IN ({', '.join(map(str, buckets)) or 'NULL'})"
        return skew_join(
            self._resolve(self.current(), bucket_filter), keys, self.keys, "left_semi"
        )

    def _slot(self) -> Column:
        return pmod(
            F.hash(*[col(key).cast("string") for key in self.keys]),
            lit(NUM_KEY_BUCKETS),
        )

    def _write_sorted(
        self, df: DataFrame, latest: Version | None, part: str
    ) -> Version:
        sorted_df = df.withColumn("_slot", self._slot()).sortWithinPartitions("_slot")
        return replace(
            self._write(sorted_df, latest, part), columns=df.schema.jsonValue()
        )

    def _with_change(self, latest: Version, delta_df: DataFrame) -> Version:
        staged = self._write_sorted(delta_df, latest, f"change-{latest.number + 1}")
        return replace(
            staged, parts={**latest.parts, **staged.parts}, columns=latest.columns
        )

    def _changes(self, version: Version) -> DataFrame:
        delta_schema = version.schema.add("_present", "boolean").add(
            "_change", "integer"
        )
        return self._read(
            list(version.parts.values())[1:], delta_schema.add("_slot", "integer")
        )

    def _not_overruled(self, df: DataFrame, deltas: DataFrame) -> DataFrame:
        latest_per_key = deltas.groupBy(*self.keys).agg(
            F.max("_change").alias("_newest")
        )
        return (
            skew_join(df, latest_per_key, self.keys, "left")
            .filter("_change <=> _newest")
            .drop("_newest")
        )

    def _resolve(self, version: Version, bucket_filter: str = "true") -> DataFrame:
        df = self._read([version.parts["base"]], version.schema.add("_slot", "integer"))
        df = df.filter(bucket_filter)
        if len(version.parts) > 1:
            deltas = self._changes(version).filter(bucket_filter)
            df = self._not_overruled(
                union_batches(df, deltas.filter("_present")), deltas
            )
        return df.select(*version.schema.names)
