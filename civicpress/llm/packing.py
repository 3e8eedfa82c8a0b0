"""Pack tokenized documents into training sequences by bounded-space online best fit.

Only documents longer than a sequence are split. The pieces are hash-partitioned into streams, and
each stream is packed in one pass with a fixed number of open sequences (Csirik and Johnson,
"Bounded space on-line bin packing: best is better than first", 1991).
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from civicpress.llm.batches import (
    select_id_and_text,
    slice_batches,
    sizes_to_offsets,
    concat_ranges,
)
from civicpress.llm.tokenizing import (
    BATCH_BYTES,
    Encoder,
    broadcast_tokenizer,
    append_end_ids,
)

SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1
MAX_OPEN_BINS = 1024
# Each stream is processed in groups ("waves") of about this many pieces, sorted longest first.
PIECES_PER_WAVE = 2048
# Each stream leaves about one sequence unfilled: fewer streams pack tighter, more run faster.
PIECES_PER_STREAM = 2**14

_TOKEN_DTYPE = np.dtype("<u4")
_BINS_PER_STREAM = 2**32


class BestFitPacker:
    """Online bin packer that puts each item in the open bin with the least free space that fits it.

    Bit ``n`` of a bitmask is set if some open bin has exactly ``n`` free, so the best bin is the
    lowest set bit at or above an item's size. If none fits and ``open_bins`` are already open, the
    fullest is closed permanently. Ties go to the most recently used bin.
    """

    def __init__(self, capacity: int, open_bins: int) -> None:
        self._capacity = capacity
        self._vacancies = open_bins
        self._rooms = 0
        self._bins_by_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin, and return the bin id and the item's offset in it."""
        if not 0 < size <= self._capacity:
            raise ValueError(
                f"cannot pack {size} tokens into a sequence of {self._capacity}"
            )
        if self._rooms >> size:
            bin_id, free_space = self._take_fullest(size)
        else:
            if not self._vacancies:
                self._take_fullest(0)
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        if free_space > size:
            self._bins_by_room[free_space - size].append(bin_id)
            self._rooms |= 1 << (free_space - size)
            self._vacancies -= 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, min_free_space: int) -> tuple[int, int]:
        fit_mask = self._rooms >> min_free_space
        free_space = min_free_space + (fit_mask & -fit_mask).bit_length() - 1
        bins = self._bins_by_room[free_space]
        if len(bins) == 1:
            self._rooms ^= 1 << free_space
        self._vacancies += 1
        return bins.pop(), free_space


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append EOS and split it into pieces of at most ``sequence_tokens``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` in the document, ``length`` and ``token_ids``
    as little-endian uint32 values. A null or empty text yields only ``eos_token_id``. Duplicate
    rows yield duplicate pieces, a null id stays null, and other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, BATCH_BYTES):
            encoder = encoder or Encoder(tokenizer.value)
            token_ids, offsets = append_end_ids(
                *encoder.encode(batch["text"]), eos_token_id
            )
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // sequence_tokens)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            starts = piece_indices * sequence_tokens
            lengths = np.minimum(
                np.repeat(doc_lengths, piece_counts) - starts, sequence_tokens
            )
            byte_offsets = (sizes_to_offsets(lengths) * _TOKEN_DTYPE.itemsize).astype(
                np.int32
            )
            buffers = [
                None,
                pa.py_buffer(byte_offsets),
                pa.py_buffer(np.asarray(token_ids, _TOKEN_DTYPE)),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(
                        np.repeat(np.arange(len(batch)), piece_counts)
                    ),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": lengths,
                    "token_ids": pa.Array.from_buffers(
                        pa.binary(), len(lengths), buffers
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return select_id_and_text(documents).mapInArrow(tokenize_and_split, schema)


def pack(
    pieces: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    expected_pieces: int | None = None,
    open_bins: int = MAX_OPEN_BINS,
    pieces_per_stream: int = PIECES_PER_STREAM,
    pieces_per_wave: int = PIECES_PER_WAVE,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, ``piece`` and ``length``.

    A sequence's pieces are contiguous from offset 0. Each wave is sorted longest first, so short
    pieces fill the space left by long ones; a wave size of one gives a pseudorandom order. Ties are
    broken by id, so the packing is independent of input partitioning and stable across task retries.
    ``expected_pieces`` only sets the number of streams and waves; an estimate avoids a count.

    Duplicate rows are packed separately. A row whose length is null or zero takes no space and gets
    nulls; one that cannot fit raises an error. Other columns pass through, but existing
    ``sequence_id`` and ``offset`` are replaced. Pieces with a null id are salted with their length.
    Empty input gives empty output.
    """
    if open_bins < 1:
        raise ValueError("open_bins must be positive")
    pieces = pieces.drop("sequence_id", "offset")
    num_pieces = pieces.count() if expected_pieces is None else expected_pieces
    num_streams = max(math.ceil(num_pieces / pieces_per_stream), 1)
    num_waves = max(math.ceil(num_pieces / num_streams / pieces_per_wave), 1)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream, packer = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for stream, size in zip(
                batch["sequence_id"].to_pylist(), batch["offset"].to_pylist()
            ):
                if stream != current_stream:
                    current_stream = stream
                    packer = BestFitPacker(sequence_tokens, open_bins)
                bin_id, offset = packer.place(size) if size else (None, None)
                sequence_ids.append(
                    stream * _BINS_PER_STREAM + bin_id if size else None
                )
                offsets.append(offset)
            new_columns = [
                pa.array(sequence_ids, pa.int64()),
                pa.array(offsets, pa.int64()),
            ]
            yield pa.record_batch(
                [*batch.columns[:-2], *new_columns], batch.schema.names
            )

    # Until packing, sequence_id and offset temporarily hold each piece's stream and size.
    salt = when(isnull("doc_id"), col("length"))
    stream = pmod(xxhash64("doc_id", "piece", salt), lit(num_streams))
    wave = pmod(xxhash64(salt, "piece", "doc_id"), lit(num_waves))
    keyed_pieces = pieces.withColumns(
        {"sequence_id": stream, "offset": col("length").cast("long")}
    )
    output_template = pieces.withColumns(
        dict.fromkeys(["sequence_id", "offset"], expr("bigint(NULL)"))
    )
    num_partitions = min(
        num_streams, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        keyed_pieces.repartitionById(num_partitions, col("sequence_id").cast("int"))
        .sortWithinPartitions("sequence_id", wave, desc("offset"), "doc_id", "piece")
        .mapInArrow(pack_partition, output_template.schema)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_into_pieces`` output into one row per sequence.

    Each row has ``token_ids``, ``doc_ids`` and ``offsets``. The offsets mark the document
    boundaries that attention must not cross.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("length"))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.token_ids, X'', (so_far, next) -> concat(so_far, next)) AS token_ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
