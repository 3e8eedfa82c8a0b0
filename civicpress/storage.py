"""Path utilities for Hadoop-compatible file systems, and scratch tables on shared storage."""

from __future__ import annotations

import tempfile
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

_SCRATCH_NAME = f"civicpress-{uuid4().hex}"


@dataclass(frozen=True)
class Location:
    """A file or directory path. Intended only for listings and small marker files."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def glob(self, pattern: str) -> list[Location]:
        """Return paths in this directory matching ``pattern``, sorted by name, using one listing."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path)
        if not statuses:
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return [Location(self.spark, path) for path in listing.split("\0")]

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a file containing ``text``. Fails if the file already exists."""
        self._draft(text).rename(self)

    def replace_text(self, text: str) -> None:
        """Atomically create or replace a file, so readers see either the old or the new contents."""
        if self._file_system.getUri().getScheme() == "file":
            # Locally, Hadoop deletes the target before renaming and keeps a separate checksum file.
            target = Path(self._hadoop_path.toUri().getPath())
            temp_file = target.with_name(f"{target.name}.{uuid4().hex}.draft")
            temp_file.write_text(text, encoding="utf-8")
            temp_file.replace(target)
            return
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
            self._file_system.getUri(), self._file_system.getConf()
        )
        file_context.rename(self._draft(text)._hadoop_path, self._hadoop_path, options)

    def _draft(self, text: str) -> Location:
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.draft")
        temp_file.write_text(text)
        return temp_file

    def rename(self, target: Location) -> None:
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path in the cluster's shared checkpoint directory, deleted when Spark exits.

    All scratch paths are under one randomly named directory created by this process. The library
    never deletes anything outside that directory.
    """
    root = Location(spark, _get_checkpoint_dir(spark)) / _SCRATCH_NAME
    if not root.exists():
        root.make_folder()
        root._file_system.deleteOnExit(root._hadoop_path)
    return root / f"{prefix}-{uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="civicpress-"))
    return sc.getCheckpointDir()


class ScratchTables:
    """Intermediate tables that survive executor loss and can be deleted together.

    When used as a context manager, the tables are deleted on exit. They cannot be read afterwards,
    so any DataFrame derived from them must be written or collected inside the block.
    """

    def __init__(self) -> None:
        self._made: list[Location] = []

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def write(self, df: DataFrame, compression: str = "snappy") -> DataFrame:
        """Materialize ``df`` to a new scratch table and return a DataFrame that reads from it."""
        table_dir = new_scratch_folder(df.sparkSession, "table")
        self._made.append(table_dir)
        df.write.parquet(table_dir.path, compression=compression)
        return df.sparkSession.read.schema(df.schema).parquet(table_dir.path)

    def write_counted(
        self, df: DataFrame, where: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Like ``write``, but also count rows (matching ``where``, if given) during the write."""
        observation = Observation()
        row_count = count("*") if where is None else count_if(where)
        return (
            self.write(df.observe(observation, row_count.alias("rows"))),
            observation.get["rows"],
        )

    def release(self, keep_last: int = 0) -> None:
        """Delete the tables written by this instance, except the most recent ``keep_last``."""
        while len(self._made) > keep_last:
            table_dir = self._made.pop(0)
            table_dir._file_system.delete(table_dir._hadoop_path, True)


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` to a scratch table that is kept until Spark exits.

    Unlike ``DataFrame.checkpoint``, the table is columnar and has accurate size statistics, so
    downstream steps get column pruning and Spark picks join strategies from actual sizes.
    """
    return ScratchTables().write(df)


def checkpoint_with_count(
    df: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Like ``checkpointed``, but also count rows (matching ``where``, if given) during the write."""
    return ScratchTables().write_counted(df, where)
