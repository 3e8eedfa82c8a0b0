"""Span counts per context, stored in a sharded table that scales with the corpus.

Spans are expanded into binary decisions only within a shard. Counts are never pruned, and the
table is neither collected nor broadcast: each bundle of texts queries the shards for its distinct
spans, so frequent contexts do not become hot keys. Nearly every bundle would query the most
frequent n-grams, so a bounded number of those is looked up once and shared by all bundles.
"""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from civicpress.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    slice_batches,
    sizes_to_offsets,
    concat_ranges,
    windows,
)
from civicpress.llm.bit_predictors import (
    LOGIT_SCALE,
    ContextLogits,
    PrefixCode,
    encode_texts,
)
from civicpress.llm.context_reading import (
    CommonGrams,
    TextContexts,
    group_logits_by_span,
)
from civicpress.llm.context_spans import (
    Grams,
    Phrases,
    Spans,
    grams_of,
    factorize,
    is_run_start,
    argsort_stems,
)
from civicpress.storage import checkpointed

BUNDLE_BYTES = 2**22
# Bytes of training text per shard.
SHARD_BYTES = 2**23
# Maximum number of n-grams whose logits are broadcast. The rest are looked up in the shards.
COMMON_GRAMS = 2**19
_PACKED_SCHEMA = "spans long, stems binary, sizes binary, tails binary, counts binary"
SPAN_COUNTS_SCHEMA = f"bundle long, shard long, {_PACKED_SCHEMA}"

_MIN_SHARDS = 128
_PRIOR_COUNT = 0.4
_SPANS_PER_PAGE = 2**15
_SPANS_PER_STEP = 2**15
_MAX_BUFFERED_SPANS = 2**20
_RUN_HEADER = "<IB"
_EMPTY_SPANS = Spans(np.zeros(0, np.uint64), pa.array([], pa.large_binary()))


class ContextCounts(NamedTuple):
    """Pages of spans and their counts in ``table``, partitioned into ``shards`` shards.

    The first page of each shard also lists that shard's most frequent n-grams and their counts.
    Tasks read the fields of ``code`` from the ``shared_code`` broadcast, stored once per executor.
    """

    code: PrefixCode
    shards: int
    table: DataFrame
    shared_code: Broadcast

    @classmethod
    def of(cls, texts: DataFrame, code: PrefixCode, text_bytes: int) -> ContextCounts:
        num_shards = max(_MIN_SHARDS, -(-text_bytes // SHARD_BYTES))

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for spans, counts in _count_spans(slice_batches(batches, BUNDLE_BYTES)):
                yield partition_spans(spans, counts, num_shards)

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, rows in groupby(_iter_rows(batches), itemgetter("shard")):
                yield _merge_shard_counts(shard, rows, COMMON_GRAMS // num_shards)

        pages = (
            texts.mapInArrow(count_partition, SPAN_COUNTS_SCHEMA)
            .repartition("shard")
            .sortWithinPartitions("shard")
            .mapInArrow(
                merge_partition,
                f"shard long, page long, common binary, {_PACKED_SCHEMA}",
            )
        )
        broadcast_code = texts.sparkSession.sparkContext.broadcast(tuple(code))
        return cls(code, num_shards, checkpointed(pages), broadcast_code)

    def answers(self, requests: DataFrame) -> DataFrame:
        """Look up the ``logits`` for all binary decisions in each row of ``partition_spans``.

        If a request includes counts, they are subtracted from the stored counts for that lookup.
        """
        broadcast_code = self.shared_code

        def lookup_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, rows in groupby(_iter_rows(batches), itemgetter("shard")):
                yield from _lookup_shard(rows, PrefixCode(*broadcast_code.value))

        return (
            self.table.drop("common")
            .unionByName(requests, allowMissingColumns=True)
            .repartition("shard")
            .sortWithinPartitions("shard", asc_nulls_last("page"))
            .mapInArrow(lookup_partition, "bundle long, shard long, logits binary")
        )

    def opinions_on(
        self, data: np.ndarray, offsets: np.ndarray, leave_out: bool = False
    ) -> list[ContextLogits]:
        """Return context logits for a few local texts; ``leave_out`` excludes their own counts."""
        contexts = TextContexts(data, offsets, CommonGrams.none())
        logits = self._asked(contexts.spans(), contexts.counts() if leave_out else None)
        return contexts.opinions(self.code, logits)

    def common_grams(self) -> CommonGrams:
        """Return up to ``COMMON_GRAMS`` of the most frequent n-grams with their logits."""
        packed_grams = (
            self.table.select("common").dropna().toArrow()["common"].to_pylist()
        )
        grams, counts = (
            np.frombuffer(b"".join(packed_grams), np.uint64).reshape(-1, 2).T
        )
        if not len(grams):
            return CommonGrams.none()
        grams, indices = np.unique(grams, return_index=True)
        common = Grams(grams)
        order = np.argsort(counts[indices])[::-1]
        logits = self._asked(common.spans, None)
        span_logits = group_logits_by_span(
            logits, common.spans.stems, common.decisions(self.code)
        )
        return CommonGrams.of(
            grams[order], common.records(self.code, span_logits).take(order)
        )

    def _asked(self, spans: Spans, counts: np.ndarray | None) -> np.ndarray:
        request_table = pa.table(partition_spans(spans, counts, self.shards))
        requests = self.table.sparkSession.createDataFrame(
            request_table, SPAN_COUNTS_SCHEMA
        )
        return decode_logits(self.answers(requests).toArrow())


def partition_spans(
    spans: Spans, counts: np.ndarray | None, num_shards: int, bundle_id: int = 0
) -> pa.RecordBatch:
    """Partition spans and their optional counts into one packed row per non-empty shard."""
    order = argsort_stems(spans.stems)
    spans = spans.take(order)
    counts = None if counts is None else counts[order]
    shard_ids = ((spans.stems >> 32) * num_shards >> 32).view(np.int64)
    starts = np.flatnonzero(is_run_start(shard_ids))
    keys = {"bundle": np.full(len(starts), bundle_id), "shard": shard_ids[starts]}
    return pa.record_batch(keys | _pack_spans(spans, counts, starts))


def decode_logits(responses: pa.Table) -> np.ndarray:
    """Decode all logits from the ``responses`` to one bundle's ``partition_spans`` rows."""
    return _decompress_runs(responses.sort_by("shard")["logits"].to_pylist(), np.int8)


def _count_spans(
    bundles: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Spans, np.ndarray]]:
    """Yield span counts. N-grams recur in every bundle, so a bounded number is pre-aggregated."""
    buffered_grams, counts = empty = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for bundle in bundles:
        data, offsets = encode_texts(bundle["text"])
        phrases = Phrases(data, offsets)
        yield phrases.spans(), phrases.counts()
        if len(buffered_grams) > _MAX_BUFFERED_SPANS:
            yield _gram_to_span_counts(buffered_grams, counts)
            buffered_grams, counts = empty
        new_grams, new_counts = np.unique(
            grams_of(windows(data, offsets)), return_counts=True
        )
        buffered_grams = np.append(buffered_grams, new_grams)
        counts = np.append(counts, new_counts)
        indices, ids = factorize(buffered_grams)
        buffered_grams = buffered_grams[indices]
        counts = np.bincount(ids, counts).astype(np.int64)
    yield _gram_to_span_counts(buffered_grams, counts)


def _gram_to_span_counts(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[Spans, np.ndarray]:
    expanded = Grams(grams)
    return expanded.spans, expanded.counts(counts)


def _merge_shard_counts(
    shard: int, rows: Iterator[dict], max_common_grams: int
) -> pa.RecordBatch:
    spans = _EMPTY_SPANS
    counts = np.zeros(0, np.int64)
    while chunk := _take_rows(rows, max(_MAX_BUFFERED_SPANS, len(counts))):
        spans, span_ids = Spans.joined([spans, _unpack_spans(chunk)]).distinct()
        counts = np.bincount(span_ids, np.append(counts, _unpack_counts(chunk))).astype(
            np.int64
        )
    indices, grams = spans.grams()
    gram_counts = np.stack([grams, counts[indices].view(np.uint64)], axis=1)
    common = gram_counts[np.argsort(-counts[indices])[:max_common_grams]].tobytes()
    page_starts = np.arange(0, len(counts), _SPANS_PER_PAGE)
    return pa.record_batch(
        {
            "shard": [shard] * len(page_starts),
            "page": page_starts,
            "common": [common] + [None] * (len(page_starts) - 1),
            **_pack_spans(spans, counts, page_starts),
        }
    )


def _lookup_shard(
    shard_rows: Iterator[dict], code: PrefixCode
) -> Iterator[pa.RecordBatch]:
    """Load a shard's pages, which must come first, then stream its requests against them."""
    stored = _EMPTY_SPANS
    counts = np.zeros(0, np.int64)
    for is_request, rows in groupby(shard_rows, lambda row: row["page"] is None):
        if not is_request:
            pages = list(rows)
            stored = _unpack_spans(pages)
            counts = _unpack_counts(pages)
            continue
        while requests := _take_rows(rows, max(_MAX_BUFFERED_SPANS, len(counts))):
            if plain_requests := [row for row in requests if row["counts"] is None]:
                yield _build_lookup_responses(plain_requests, stored, counts, code)
            for row in requests:
                if row["counts"] is not None:
                    yield _build_lookup_responses(
                        [row], *_subtract_counts(row, stored, counts), code
                    )


def _subtract_counts(
    row: dict, stored: Spans, counts: np.ndarray
) -> tuple[Spans, np.ndarray]:
    held_out = _unpack_spans([row])
    matches = _find_spans_by_stem(held_out, stored)
    spans, span_ids = Spans.joined([stored.take(matches), held_out]).distinct()
    counts = np.bincount(span_ids, np.append(counts[matches], -_unpack_counts([row])))
    correction_spans, deltas = _negative_count_corrections(spans, counts)
    spans = Spans.joined([spans, correction_spans])
    counts = np.append(counts, deltas)
    order = np.argsort(spans.stems, kind="stable")
    return spans.take(order), counts[order]


def _negative_count_corrections(
    spans: Spans, counts: np.ndarray
) -> tuple[Spans, list[float]]:
    """Return extra spans and counts that keep every (context, byte) count non-negative.

    A passage sliced from a text has a few spans at its boundaries that were never counted.
    """
    prefixes = {
        (spans.stems[index], tail[:size])
        for index in np.flatnonzero(counts < 0)
        for tail in [spans.tails[index].as_py()]
        for size in range(1, len(tail) + 1)
    }
    deltas = Counter()
    for stem, tail in prefixes:
        run = slice(
            *(np.searchsorted(spans.stems, stem, side) for side in ("left", "right"))
        )
        has_prefix = pc.starts_with(spans.tails[run], tail).to_numpy(
            zero_copy_only=False
        )
        if (total := counts[run][has_prefix].sum()) < 0:
            deltas[stem, tail] -= total
            if len(tail) > 1:
                deltas[stem, tail[:-1]] += total
    stems = np.array([stem for stem, _ in deltas], np.uint64)
    return Spans(stems, pa.array([tail for _, tail in deltas], pa.large_binary())), [
        *deltas.values()
    ]


def _find_spans_by_stem(requested: Spans, stored: Spans) -> np.ndarray:
    """Return the indices of the ``stored`` spans that share a stem with a ``requested`` span."""
    stems = np.sort(requested.stems[is_run_start(requested.stems)])
    stems = stems[is_run_start(stems)]
    starts = np.searchsorted(stored.stems, stems)
    return concat_ranges(starts, np.searchsorted(stored.stems, stems, "right") - starts)


def _build_lookup_responses(
    requests: list[dict], stored: Spans, counts: np.ndarray, code: PrefixCode
) -> pa.RecordBatch:
    """Build responses, computing logits once per distinct span in chunks of whole stems."""
    requested = _unpack_spans(requests)
    matches = _find_spans_by_stem(requested, stored)
    spans, span_ids = Spans.joined([stored.take(matches), requested]).distinct()
    counts = np.bincount(span_ids[: len(matches)], counts[matches], len(spans.stems))
    chunk_starts = np.unique(
        np.searchsorted(spans.stems, spans.stems[::_SPANS_PER_STEP])
    )
    parts = [
        _compute_span_logits(spans.part(start, stop), counts[start:stop], code)
        for start, stop in pairwise([*chunk_starts, len(counts)])
    ]
    logits, bounds = flatten_to_bytes(
        pa.concat_arrays(parts).take(span_ids[len(matches) :])
    )
    return pa.record_batch(
        {
            "bundle": [row["bundle"] for row in requests],
            "shard": [row["shard"] for row in requests],
            "logits": _compress_runs(
                logits, bounds[sizes_to_offsets([row["spans"] for row in requests])]
            ),
        }
    )


def _compute_span_logits(
    spans: Spans, counts: np.ndarray, code: PrefixCode
) -> pa.Array:
    """Compute each span's logits, signed in favour of the bits that encode it.

    Spans with the same stem traverse the prefix tree in lockstep for as long as they share a path.
    """
    bits, bounds = code.spelt(spans.symbols(code), code.bits)
    bounds = bounds[flatten_to_bytes(spans.tails)[1]]
    logits = _quantized_logits(counts.clip(0), 0).repeat(np.diff(bounds))
    has_next = np.ones(len(bits), bool)
    has_next[bounds[1:] - 1] = False
    positions = bounds[:-1]
    paths = np.cumsum(is_run_start(spans.stems))
    is_active = True
    while len(positions):
        is_shared = np.bincount(paths) > 1
        remaining = np.flatnonzero(is_shared.take(paths) & is_active)
        positions = positions.take(remaining)
        counts = counts.take(remaining)
        nodes = np.cumsum(is_shared).take(paths.take(remaining))
        branch = bits.take(positions)
        paths = 2 * nodes + branch
        totals = np.bincount(paths, counts, 2 * np.count_nonzero(is_shared) + 2)
        logits[positions] = _quantized_logits(totals[1::2], totals[::2]).take(nodes) * (
            2 * branch - 1
        )
        is_active = has_next.take(positions)
        positions = positions + 1
    return to_binary_array(logits, bounds)


def _quantized_logits(
    positive_counts: np.ndarray, negative_counts: np.ndarray | int
) -> np.ndarray:
    odds = (positive_counts + _PRIOR_COUNT) / (negative_counts + _PRIOR_COUNT)
    return np.rint(LOGIT_SCALE * np.log(odds)).clip(-127, 127).astype(np.int8)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in slice_batches(batches, BUNDLE_BYTES, "tails"):
        yield from batch.to_pylist()


def _take_rows(rows: Iterator[dict], num_spans: int) -> list[dict]:
    """Consume rows until they hold at least ``num_spans`` spans or the iterator is exhausted."""
    chunk = []
    while num_spans > 0 and (row := next(rows, None)):
        chunk.append(row)
        num_spans -= row["spans"]
    return chunk


def _pack_spans(
    spans: Spans, counts: np.ndarray | None, starts: np.ndarray
) -> dict[str, pa.Array]:
    """Pack spans into rows that begin at ``starts``. The lowest bit of a size flags a new stem."""
    data, offsets = flatten_to_bytes(spans.tails)
    bounds = np.append(starts, len(spans.stems))
    is_new = is_run_start(spans.stems)
    is_new[starts] = True
    return {
        "spans": pa.array(np.diff(bounds)),
        "stems": _compress_runs(
            spans.stems[is_new], np.searchsorted(np.flatnonzero(is_new), bounds)
        ),
        "sizes": _compress_runs(
            np.diff(offsets).astype(np.uint8) << 1 | is_new, bounds
        ),
        "tails": _compress_runs(data, offsets[bounds]),
        "counts": (
            pa.nulls(len(starts), pa.binary())
            if counts is None
            else _compress_runs(counts, bounds)
        ),
    }


def _unpack_spans(rows: list[dict]) -> Spans:
    stems = _decompress_runs([row["stems"] for row in rows], np.uint64)
    sizes, data = (
        _decompress_runs([row[key] for row in rows], np.uint8)
        for key in ("sizes", "tails")
    )
    run_lengths = np.diff(np.flatnonzero(sizes & 1 > 0), append=len(sizes))
    return Spans(
        stems.repeat(run_lengths), to_binary_array(data, sizes_to_offsets(sizes >> 1))
    )


def _unpack_counts(rows: list[dict]) -> np.ndarray:
    return _decompress_runs([row["counts"] for row in rows], np.int64)


def _compress_runs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Compress each run of values and prefix it with its length and the byte width of a value.

    Values are split into byte planes, least significant first, using the narrowest type that fits.
    """
    codec = pa.Codec("zstd")
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = np.ascontiguousarray(
        values.view(np.uint8).reshape(-1, values.itemsize).T[:width]
    )
    packed = [
        struct.pack(_RUN_HEADER, stop - start, width)
        + codec.compress(planes[:, start:stop].ravel(), asbytes=True)
        for start, stop in pairwise(bounds.tolist())
    ]
    return pa.array(packed, pa.binary())


def _decompress_runs(runs: list[bytes], dtype: type) -> np.ndarray:
    codec = pa.Codec("zstd")
    headers = [struct.unpack_from(_RUN_HEADER, run) for run in runs]
    values = np.zeros(sum(length for length, _ in headers), dtype)
    offset = 0
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    for run, (length, width) in zip(runs, headers):
        raw = codec.decompress(
            run[struct.calcsize(_RUN_HEADER) :], length * width, asbytes=True
        )
        for plane, decoded in zip(
            planes, np.frombuffer(raw, np.uint8).reshape(width, length)
        ):
            plane[offset : offset + length] = decoded
        offset += length
    return values
