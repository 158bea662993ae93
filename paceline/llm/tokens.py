"""Encode batches of texts as token ids, tokenizing each distinct word only once per batch.

A byte-level BPE tokenizer never merges across the boundary before the whitespace that precedes a
word, so a text's ids are the concatenated ids of the pre-tokens between those boundaries. Other
kinds of tokenizer encode whole texts.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from paceline.llm.arrays import to_list_array, lengths_to_offsets
from paceline.llm.words import WordBatch

# Matches Latin-script pre-tokens with no special token. All Unicode versions split these alike.
_PLAIN_TEXT_PATTERN = r"^[\t-\r ][!-;=-~\x{c0}-\x{24f}][\t-\r -;=-~\x{c0}-\x{24f}]*$"
# The standard split pattern, adapted to plain pre-tokens joined by a "<" delimiter that it skips.
# The delimiter marks each boundary, so no lookahead, and therefore no backtracking, is needed.
_PLAIN_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}<]+|\s+"
)


def load_tokenizer(path: str) -> dict[str, object]:
    """Load a ``tokenizers`` file and return the keyword arguments for :func:`encode`.

    For plain byte-level BPE, the vocabulary is also loaded into ``tiktoken``, which encodes plain
    words to the same ids many times faster.
    """
    return _build_encoder_args(Tokenizer.from_file(path))


def broadcast_tokenizer(
    spark: SparkSession, path: str
) -> Callable[[], dict[str, object]]:
    """Broadcast a tokenizer file and return a :func:`load_tokenizer` equivalent for tasks to call.

    Only the driver needs the file. It broadcasts the raw bytes, because building the tokenizer
    takes many times the file's size in memory.
    """
    broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get_encoder_args() -> dict[str, object]:
        # Workers reuse a broadcast value across tasks, so it doubles as a per-worker cache.
        if "loaded" not in (cache := broadcast.value):
            cache["loaded"] = _build_encoder_args(Tokenizer.from_buffer(cache["file"]))
        return cache["loaded"]

    return get_encoder_args


def _build_encoder_args(tokenizer: Tokenizer) -> dict[str, object]:
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _is_plain_byte_bpe(tokenizer):
        return {"tokenizer": tokenizer}
    # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(enumerate(sorted(set(range(256)) - set(printable)), 0x100))
    added_tokens = tokenizer.get_added_tokens_decoder()
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in tokenizer.get_vocab().items()
        if rank not in added_tokens
    }
    token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
    token_bytes[list(ranks.values())] = list(map(len, ranks))
    # Without special tokens, tiktoken matches an empty one at every byte and has to reject each.
    dummy_tokens = {"\0": len(token_bytes)}
    merger = tiktoken.Encoding(
        "words",
        pat_str=_PLAIN_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=dummy_tokens,
    )
    return {"tokenizer": tokenizer, "merger": merger, "token_bytes": token_bytes}


def encode(
    texts: pa.Array,
    words: WordBatch,
    tokenizer: Tokenizer,
    merger: tiktoken.Encoding | None = None,
    token_bytes: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ids and per-text token counts, given the output of ``pretokenize``."""
    if merger is None:
        text_ids = _encode_each(texts.fill_null(""), tokenizer)
        return text_ids.flatten().to_numpy(), text_ids.value_lengths().to_numpy()
    is_plain = pc.match_substring_regex(words.vocabulary, _PLAIN_TEXT_PATTERN).to_numpy(
        zero_copy_only=False
    )
    # BPE merging takes quadratic time in tiktoken, so very long words fall back to the tokenizer.
    is_plain &= pc.binary_length(words.vocabulary).to_numpy() <= 256
    plain_words = words.vocabulary.filter(is_plain)
    joined = pc.binary_join(
        to_list_array(plain_words.cast(pa.string()), [len(plain_words)]), "<"
    )[0].as_py()
    ids = merger.encode_to_numpy(joined, disallowed_special=())
    offsets = np.searchsorted(
        lengths_to_offsets(token_bytes[ids]),
        lengths_to_offsets(pc.binary_length(plain_words).to_numpy()),
    )
    fallback_ids = _encode_each(words.vocabulary.filter(~is_plain), tokenizer)
    inverse_order = np.argsort(np.argsort(~is_plain, kind="stable"))
    ids_per_word = pa.concat_arrays(
        [to_list_array(ids, np.diff(offsets)), fallback_ids]
    ).take(inverse_order[words.codes])
    return ids_per_word.flatten().to_numpy(), np.diff(
        ids_per_word.offsets.to_numpy()[lengths_to_offsets(words.counts)]
    )


def _encode_each(texts: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
    encoded = [
        tokenizer.encode(text.as_py(), add_special_tokens=False).ids for text in texts
    ]
    return to_list_array(
        np.fromiter(chain(*encoded), np.uint32), list(map(len, encoded))
    )


def _is_plain_byte_bpe(tokenizer: Tokenizer) -> bool:
    """Check that pre-tokenizing is safe and that merging by lowest id matches the merge list."""
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or not required.items() <= pre_tokenizer.items()
    ):
        return False
    if any(
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ):
        return False
    for added_token in config["added_tokens"]:
        spans_words = (
            added_token["lstrip"]
            or added_token["rstrip"]
            or len(added_token["content"].split()) > 1
        )
        if spans_words or not added_token["content"].startswith("<"):
            return False
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    return (
        tokenizer.get_vocab_size()
        == 256 + len(merged_tokens) + len(config["added_tokens"])
        and ids == sorted(set(ids))
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens)
    )
