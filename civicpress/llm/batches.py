"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

SPACES = np.uint64(int.from_bytes(b" " * 8))

# 2**64 divided by the golden ratio, the usual multiplier for multiplicative hashing.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def sanitize_text(column: str) -> Column:
    """A text column with null as the empty text, and U+FFFD for bytes that are not UTF-8."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Only ``doc_id`` and the ``readable`` text."""
    return documents.select(col("doc_id").cast("long"), sanitize_text("text"))


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int,
    column: str = "text",
    row_bytes: int = 128,
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``max_bytes`` of text, or of one longer row.

    Every row counts ``row_bytes`` more, which bounds the number of rows as well. Workers outlive
    their tasks, so what Arrow and NumPy have freed is handed back to the system in between.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + row_bytes
        before = sizes_to_offsets(sizes)
        start = 0
        while start < len(batch):
            stop = max(
                np.searchsorted(before, before[start] + max_bytes, "right") - 1,
                start + 1,
            )
            yield batch.slice(start, stop - start)
            start = stop
            pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of the given sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + size)`` for each pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of non-null texts end to end, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes between the offsets as binary values, without a copy: ``flat_bytes`` undone."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """The words of each text, with A-Z in lower case, joined by single spaces."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    return pc.binary_join(words, pa.scalar(" ", texts.type))


def append_suffix(texts: pa.Array, suffix: str) -> pa.Array:
    nothing = pa.scalar("", texts.type)
    return pc.binary_join_element_wise(texts, pa.scalar(suffix, texts.type), nothing)


def windows(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Every byte with the seven before it as one number, the latest on top.

    Before the start of its own text, a window holds spaces.
    """
    padded = np.concatenate((np.zeros(7, np.uint8), data))
    found = np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()
    for known in range(1, 8):
        early = offsets[:-1][np.diff(offsets) >= known] + known - 1
        unknown = np.uint64(2 ** (64 - 8 * known) - 1)
        found[early] = found[early] & ~unknown | SPACES & unknown
    return found


def hash_to_buckets(values: np.ndarray, salt: int, bits: int) -> np.ndarray:
    """Unsigned 64-bit values hashed to ``bits`` bits, as indexes."""
    mixed = values + np.uint64(salt + 1)
    mixed *= np.uint64(_GOLDEN_RATIO_64 * (2 * salt + 1) % 2**64)
    mixed >>= 64 - bits
    return mixed.view(np.int64)
