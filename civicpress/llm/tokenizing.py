"""Tokenization with a ``tokenizers`` file, caching token ids per distinct word in each task."""

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from civicpress.llm.batches import sizes_to_offsets

# Bytes of text per batch. The words in a batch are dictionary-encoded together.
BATCH_BYTES = 2**21
# Maximum number of words whose token ids a task caches between batches.
REMEMBERED_WORDS = 2**19

_WORDS_PER_CALL = 2**10
# Splits a word into Latin letters and trailing punctuation, or captures all of it as ``other``.
_WORD_PARTS_PATTERN = (
    r"(?s)^(?:(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!#-&)*,.:;?]*)|(?P<other>.*))$"
)
_PROBE_TEXT = " It's  a\tTest,, 42 TIMES!\n\n(over):\x0bÉté% tokenization .\r\x0c"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition so that executors do not need access to its file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Encodes texts as the tokenizer does, without added special tokens, truncation or padding.

    A tokenizer that marks word ends, drops whitespace and ignores case encodes a word the same way
    in any context. Such tokenizers are only called for uncached words; others receive whole texts.
    """

    def __init__(self, definition: str, special_tokens_as_text: bool = False) -> None:
        # Each task has one core, so extra threads would only waste memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_tokens_as_text
        self._letters = _WordCache()
        self._others = _WordCache()
        self._by_word = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            tokens = map(
                self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
            )
            self._ends_word = np.array(
                [(token or "").endswith(suffix) for token in tokens]
            )
            self._by_word = self._word_by_word(pa.array([_PROBE_TEXT])) == self._each(
                [_PROBE_TEXT]
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning concatenated token ids and per-text offsets."""
        if self._by_word:
            ids = self._word_by_word(texts.cast(pa.string()))
        else:
            ids = pa.concat_arrays([self._each([text.as_py()]) for text in texts])
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _word_by_word(self, texts: pa.Array) -> pa.LargeListArray:
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.values.dictionary_encode()
        letters, punctuation, other = pc.extract_regex(
            dict_array.dictionary, _WORD_PARTS_PATTERN
        ).flatten()
        prefix_ids = self._letters.ids_of(pc.utf8_lower(letters), self._in_one_go)
        suffix_ids = self._others.ids_of(
            pc.binary_join_element_wise(punctuation, other, ""), self._each
        )
        interleave_indices = np.arange(2 * len(prefix_ids)).reshape(2, -1).T.ravel()
        part_ids = pa.concat_arrays([prefix_ids, suffix_ids]).take(interleave_indices)
        ids = _concat_lists(part_ids, np.arange(0, len(part_ids) + 1, 2)).take(
            dict_array.indices
        )
        return _concat_lists(ids, words.offsets)

    def _in_one_go(self, words: list[str]) -> pa.LargeListArray:
        """Encode alphabetic words as a single text, then split the ids at end-of-word tokens."""
        ids = self._each([" ".join(words)]).values
        ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        word_offsets = sizes_to_offsets(np.fromiter(map(bool, words), bool))
        if len(ends) != word_offsets[-1]:
            return self._each(words)
        return pa.LargeListArray.from_arrays(np.append(0, ends)[word_offsets], ids)

    def _each(self, texts: list[str]) -> pa.LargeListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(np.fromiter(map(len, ids), np.int64)),
            np.fromiter(chain.from_iterable(ids), np.uint32),
        )


class _WordCache:
    """Caches ids for the first ``REMEMBERED_WORDS`` words, which tend to cover the common ones."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def ids_of(
        self, words: pa.Array, encode: Callable[[list[str]], pa.Array]
    ) -> pa.LargeListArray:
        cached_words = self._words[:REMEMBERED_WORDS]
        ids = self._ids[:REMEMBERED_WORDS]
        dict_array = pa.concat_arrays([cached_words, words]).dictionary_encode()
        self._words = dict_array.dictionary
        starts = range(len(cached_words), len(self._words), _WORDS_PER_CALL)
        uncached_batches = (
            self._words[start : start + _WORDS_PER_CALL].to_pylist() for start in starts
        )
        self._ids = pa.concat_arrays([ids, *map(encode, uncached_batches)])
        return self._ids.take(dict_array.indices[len(cached_words) :])


def _concat_lists(
    lists: pa.LargeListArray, bounds: pa.Array | np.ndarray
) -> pa.LargeListArray:
    """Concatenate the lists between each pair of consecutive bounds."""
    return pa.LargeListArray.from_arrays(lists.offsets.take(bounds), lists.values)


def append_end_ids(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each encoded text and return the updated ids and offsets."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
