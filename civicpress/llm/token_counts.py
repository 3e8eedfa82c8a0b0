"""Count the tokens of each document in flat token files that have no index.

A file contains only token ids, with a separator id after each document. Files are split into blocks
that tasks search for separators independently. A prefix scan over one summary row per block then
computes the start offset of each block's first document and the number of preceding documents.
"""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, every, expr, lit

from civicpress.storage import checkpointed, checkpoint_with_count

BLOCK_TOKENS = 2**21
BLOCKS_PER_TASK = 32
# The scan runs within bands of this many blocks, then across bands, to keep windows small.
BLOCKS_PER_BAND = 2**12


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of non-empty files without reading them."""
    files = spark.read.load(
        directory, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select("path", "length")


def compute_document_lengths(
    files: DataFrame,
    separator_id: int,
    token_dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
    blocks_per_band: int = BLOCKS_PER_BAND,
) -> DataFrame:
    """Return one row per document in ``files``, given each file's ``path`` and byte ``length``.

    The output has ``path``, ``doc_no`` (zero-based per file), ``start`` (in tokens), ``n_tokens``
    (excluding the separator) and ``terminated`` (false for tokens after a file's last separator).
    ``token_dtype`` is a NumPy dtype, and any path that ``pyarrow.fs`` can open is supported.

    Consecutive separators delimit an empty document. Documents never span files, and a truncated
    final token is ignored. Paths are deduplicated; empty files and rows with a null path or length
    produce no documents. A file shorter than its listed length raises an error. Other columns are
    ignored.
    """
    token_bytes = np.dtype(token_dtype).itemsize
    blocks, num_blocks = checkpoint_with_count(
        files.groupBy("path")
        .agg(expr(f"max(length) div {token_bytes}").alias("tokens"))
        .filter("path IS NOT NULL AND tokens > 0")
        .selectExpr(
            "*", f"explode(sequence(0, (tokens - 1) div {block_tokens})) AS block"
        )
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_blocks // BLOCKS_PER_TASK, min(num_blocks, parallelism), 1)

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                offset = block["block"] * block_tokens
                size = min(block_tokens, block["tokens"] - offset)
                data = _read_range(
                    block["path"], offset * token_bytes, size * token_bytes
                )
                ends = offset + np.flatnonzero(
                    np.frombuffer(data, token_dtype) == separator_id
                )
                if (
                    offset + size == block["tokens"]
                    and block["tokens"] - 1 not in ends[-1:]
                ):
                    ends = np.append(ends, block["tokens"])
                yield batch.slice(row_index, 1).append_column("ends", pa.array([ends]))

    doc_ends_df = checkpointed(
        blocks.repartition(num_partitions, "path", "block").mapInArrow(
            find_document_ends, "path string, tokens long, block long, ends array<long>"
        )
    )
    previous_ends_expr = "concat(array(coalesce(previous_end, -1)), ends)"
    return (
        doc_ends_df.join(
            _compute_block_offsets(doc_ends_df, blocks_per_band), ["path", "block"]
        )
        .selectExpr(
            "path", "tokens", "docs_before", "ends", f"{previous_ends_expr} AS after"
        )
        .selectExpr(
            "path", "tokens", "docs_before", "posexplode(arrays_zip(after, ends))"
        )
        .filter("col.ends IS NOT NULL")
        .selectExpr(
            "path",
            "docs_before + pos AS doc_no",
            "col.after + 1 AS start",
            "col.ends - col.after - 1 AS n_tokens",
            "col.ends < tokens AS terminated",
        )
    )


def aggregate_by_file(lengths: DataFrame) -> DataFrame:
    """Aggregate the output of ``compute_document_lengths`` by file."""
    return lengths.groupBy("path").agg(
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
        every("terminated").alias("terminated"),
    )


def open_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and the path within it."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def _read_range(path: str, start: int, size: int) -> bytes:
    file_system, fs_path = open_file_system(path)
    with file_system.open_input_file(fs_path) as file:
        data = file.read_at(size, start)
    if len(data) < size:
        raise OSError(f"{path} is shorter than it was listed")
    return data


def _compute_block_offsets(doc_ends_df: DataFrame, blocks_per_band: int) -> DataFrame:
    """Return the count and last end offset of the documents ending before each block of a file."""
    summaries = doc_ends_df.selectExpr(
        "path",
        "block",
        f"block div {blocks_per_band} AS band",
        "size(ends) AS docs",
        "try_element_at(ends, -1) AS end",
    )

    def prefix_scan(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        docs_before = coalesce(F.sum("docs").over(window), lit(0)).alias(
            f"docs_before_{order_col}"
        )
        previous_end = F.max("end").over(window).alias(f"end_before_{order_col}")
        return df.select(*keys, order_col, docs_before, previous_end)

    bands = summaries.groupBy("path", "band").agg(
        F.sum("docs").alias("docs"), F.max("end").alias("end")
    )
    return (
        prefix_scan(summaries, ["path", "band"], "block")
        .join(prefix_scan(bands, ["path"], "band"), ["path", "band"])
        .selectExpr(
            "path",
            "block",
            "docs_before_band + docs_before_block AS docs_before",
            "coalesce(end_before_block, end_before_band) AS previous_end",
        )
    )
