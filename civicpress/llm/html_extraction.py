"""Extract the main text of web pages with a conditional random field (CRF) over leaf blocks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, compress
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, xxhash64

from civicpress.llm.batches import slice_batches, sizes_to_offsets, sanitize_text
from civicpress.llm.chain_crf import Chains, CRFModel, fit
from civicpress.llm.html_features import RELATIONS, Page
from civicpress.llm.html_layouts import render_random_layout
from civicpress.llm.sampling import bounded_sample

# Maximum number of CRF training pages, and maximum size of each page in bytes.
TRAINING_PAGES = 300
TRAINING_PAGE_BYTES = 2**18
# Total number of synthetic pages generated from the training articles for data augmentation.
SYNTHETIC_LAYOUTS = 900
FEATURES = 2**16

_SLICE_BYTES = 2**21
_BLOCKS_PER_LAYOUT = 40
# Placeholder text for the synthetic layouts, used only if no page is labelled.
_PLACEHOLDER_BLOCKS = [
    "Lorem ipsum",
    *(" ".join(["Dolor sit amet elit."] * n) for n in (9, 1, 20, 4, 12)),
]


def sample_training_pages(
    pages: DataFrame, max_pages: int = TRAINING_PAGES
) -> DataFrame:
    """Sample up to ``max_pages`` pages, excluding those larger than ``TRAINING_PAGE_BYTES``."""
    eligible_df = pages.filter(octet_length("html") <= TRAINING_PAGE_BYTES)
    return bounded_sample(eligible_df, "page_id", max_pages, pages.count())


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return the ``html`` and main ``text`` of pages with ``article`` or ``main`` content.

    These weak labels replace manual annotation. The CRF then generalizes to pages without the tags.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES, "html"):
            texts = []
            for page in map(Page, batch["html"].to_pylist()):
                is_main = page.tagged_as_article("article")
                is_main = is_main if any(is_main) else page.tagged_as_article("main")
                texts.append(
                    "\n".join(block.text for block in compress(page.blocks, is_main))
                )
            yield batch.append_column("text", pa.array(texts, pa.string()))

    html_df = pages.select(sanitize_text("html"))
    return html_df.mapInArrow(label_batches, "html string, text string").filter(
        "text <> ''"
    )


def train(labelled_df: DataFrame, other_layouts: int = SYNTHETIC_LAYOUTS) -> CRFModel:
    """Train the CRF on a sample of pages with ``html`` and main ``text`` (one block per line).

    Uses at most ``TRAINING_PAGES`` rows, skipping nulls and oversized pages. If no rows qualify,
    the model is trained only on synthetic layouts of placeholder text.
    """
    valid_df = labelled_df.select("html", "text").dropna()
    valid_df = valid_df.filter(octet_length("html") <= TRAINING_PAGE_BYTES)
    sample = valid_df.orderBy(xxhash64("html", "text")).limit(TRAINING_PAGES).collect()
    examples = [(html, text.split("\n")) for html, text in sample]
    articles = [lines for _, lines in examples if lines[0].strip()] or [
        _PLACEHOLDER_BLOCKS
    ]
    for i in range(other_layouts):
        lines = articles[i % len(articles)][:_BLOCKS_PER_LAYOUT]
        examples.append((render_random_layout(lines, str(i)), lines))
    texts, chains = _featurize_pages(html for html, _ in examples)
    labels = chain.from_iterable(
        map(_align_labels, texts, (lines for _, lines in examples))
    )
    return fit(chains, np.fromiter(labels, np.int64), FEATURES, len(RELATIONS))


def extract(pages: DataFrame, model: CRFModel) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text``, ``n_blocks`` and ``n_main_blocks`` per page.

    The text consists of the blocks selected by Viterbi decoding, joined by newlines in document
    order. It is empty if no blocks are selected, as for null ``html``. Malformed markup is parsed
    on a best-effort basis. Duplicate rows are processed independently, and a null id or URL stays
    null. Other columns are ignored, and empty input returns an empty result.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES, "html"):
            texts, chains = _featurize_pages(batch["html"].to_pylist())
            labels = np.split(model.viterbi(chains), chains.offsets[1:-1])
            main_blocks = [list(compress(*page)) for page in zip(texts, labels)]
            yield pa.record_batch(
                {
                    "page_id": batch["page_id"],
                    "url": batch["url"],
                    "text": pa.array(map("\n".join, main_blocks), pa.string()),
                    "n_blocks": np.diff(chains.offsets),
                    "n_main_blocks": _sizes(main_blocks),
                }
            )

    return pages.select(
        col("page_id").cast("long"), "url", sanitize_text("html")
    ).mapInArrow(
        extract_batches,
        "page_id long, url string, text string, n_blocks long, n_main_blocks long",
    )


def _featurize_pages(sources: Iterable[str]) -> tuple[list[list[str]], Chains]:
    """Return the block texts of each page and the pages encoded as chains of hashed features."""
    texts = []
    features = [np.empty(0, np.int64)]
    feature_counts = []
    relations = []
    for page in map(Page, sources):
        feature_names = page.features()
        hashes = map(crc32, map(str.encode, chain.from_iterable(feature_names)))
        texts.append([block.text for block in page.blocks])
        features.append(np.fromiter(hashes, np.int64))
        feature_counts += map(len, feature_names)
        relations += page.relations()
    return texts, Chains(
        np.concatenate(features) % FEATURES,
        sizes_to_offsets(np.array(feature_counts, np.int64)),
        np.array(relations, np.int64),
        sizes_to_offsets(_sizes(texts)),
    )


def _sizes(lists: Sequence[Sequence]) -> np.ndarray:
    return np.fromiter(map(len, lists), np.int64)


def _align_labels(blocks: Sequence[str], main_lines: Sequence[str]) -> Iterator[bool]:
    """Yield whether each block matches the next main-text line, skipping lines not on the page."""
    block_texts = set(blocks)
    remaining_lines = [line for line in reversed(main_lines) if line in block_texts]
    for block in blocks:
        is_main = remaining_lines[-1:] == [block]
        if is_main:
            remaining_lines.pop()
        yield is_main
