"""Split Arrow batches of texts into words without creating a Python object per word.

A word is a maximal run of characters other than ASCII whitespace, ``[^\\x20\\x09-\\x0D]+``.
A null text has no words.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from paceline.llm.arrays import lengths_to_offsets, returning_memory, runs

SLICE_BYTES = 2 << 20
# Per-row overhead added to the text size, so that a slice of empty texts is still bounded.
ROW_BYTES = 128
# The pre-tokenization pattern that byte-level BPE tokenizers apply before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Bytes guaranteed to start a word. Excluded bytes may start a special token or Unicode whitespace.
_IS_WORD_START = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), list(b"<\xc2\xe1\xe2\xe3")
)


@dataclass(frozen=True)
class WordBatch:
    """The dictionary-encoded words of a batch of texts, in their original order."""

    vocabulary: pa.Array
    codes: np.ndarray
    """Each word's index in ``vocabulary``."""
    text_of: np.ndarray
    """The index of the text that each word belongs to."""
    counts: np.ndarray
    """The number of words in each text."""

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split the texts on ASCII whitespace, preserving case."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten()
        text_indices = pc.list_parent_indices(word_lists)
        is_word = pc.greater(pc.binary_length(words), 0)
        if is_word.false_count:
            words = words.filter(is_word)
            text_indices = text_indices.filter(is_word)
        encoded = words.dictionary_encode()
        text_indices = text_indices.to_numpy()
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts)

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum a number or flag, given per vocabulary entry, over the words of each text."""
        word_values = vocab_values.to_numpy(zero_copy_only=False)[self.codes]
        return np.diff(lengths_to_offsets(word_values)[lengths_to_offsets(self.counts)])


def pretokenize(texts: pa.Array, at_marks: bool = False) -> WordBatch:
    """Split texts losslessly before each whitespace character that directly precedes a word.

    With ``at_marks``, also split between an ASCII letter and a following punctuation mark. No match
    of :data:`SPLIT_PATTERN` crosses either kind of boundary.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    raw_bytes = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
    is_boundary = np.zeros(len(raw_bytes) + 1, bool)
    is_boundary[:-2] = _IS_SPACE[raw_bytes[:-1]] & _IS_WORD_START[raw_bytes[1:]]
    # Do not treat a text's last byte as leading whitespace for the first word of the next text.
    is_boundary[text_offsets - text_offsets[0] - 1] = False
    is_boundary[text_offsets - text_offsets[0]] = True
    if at_marks:
        punct_indices = np.flatnonzero(_IS_PUNCTUATION[raw_bytes])
        is_boundary[punct_indices[_IS_LETTER[raw_bytes[punct_indices - 1]]]] = True
    boundaries = np.flatnonzero(is_boundary) + text_offsets[0]
    pretokens = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    encoded = pretokens.dictionary_encode()
    counts = np.diff(np.searchsorted(boundaries, text_offsets))
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
    return WordBatch(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each exceeding ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    for start, length in zip(*runs(lengths_to_offsets(sizes)[:-1] // max_bytes)):
        with returning_memory():
            yield slice(int(start), int(start + length))


def iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield the ``text`` column of a partition in slices of bounded size."""
    for batch in batches:
        yield from (
            batch["text"][row_slice] for row_slice in iter_slices(batch["text"])
        )


def compute_text_metrics(
    text: Column,
    metrics_fn: Callable[..., Mapping[str, np.ndarray | pa.Array]],
    schema: str,
    *extra_columns: Column,
) -> Column:
    """Compute metric columns for each text with a vectorized function, for use in ``select``.

    ``metrics_fn`` receives a size-bounded slice of the texts and of any ``extra_columns``. The UDF
    is wrapped in a generator expression, as Spark would otherwise re-evaluate it for every filter
    on its results.
    """

    def compute_batch_metrics(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        results = (
            metrics_fn(*(column[row_slice] for column in (texts, *extra_arrays)))
            for row_slice in iter_slices(texts)
        )
        return pa.concat_arrays(
            [pa.record_batch(result).to_struct_array() for result in results]
        )

    return F.inline(
        F.array(
            F.arrow_udf(compute_batch_metrics, schema)(
                text.cast("string"), *extra_columns
            )
        )
    )
