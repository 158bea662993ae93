"""A hashed maximum-entropy language model with distributed training and scoring.

The model follows Mikolov et al., "Strategies for training large scale neural network language
models" (2011). N-gram and skip-gram contexts are hashed into a weight table that scales with the
corpus. The softmax is factored: it predicts a class, then a slot within that class. Frequent words
have a dedicated slot, while rarer words share one in proportion to their smoothed counts. With all
weights at zero this is exactly the unigram model, so training only has to learn context effects.

Tokens are the words of a text, ASCII-lowercased, followed by an end token. They are identified by
64-bit hashes. When used as context, a word too rare to learn from is replaced by its suffix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    count_pairs,
    with_memory_release,
    pack,
    mix_hash64,
    unpack,
)
from paceline.llm.frames import row_key, sum_counts_in_partition
from paceline.llm.meetings import lean_transfers
from paceline.llm.weights import COUNT_UNIT, FeatureCounts, TaskView, WeightMatrix
from paceline.llm.words import WordBatch, hash_strings, iter_slices, iter_text_slices
from paceline.operators.frames import with_columns, aggregate_by
from paceline.sources.scratch import CheckpointSlot, materialize, observed, scratch_path

# Each context lists the lags of its words: a bigram, a trigram and two skip bigrams.
CONTEXTS = ((1,), (1, 2), (2,), (3,))
SMOOTHING = 0.5

# Minimum count for a word to get its own context symbol, and suffix buckets for all other words.
_CONTEXT_COUNT, _ENDINGS = 256, 1 << 10
# Training tokens per hash row, and the minimum row count, for each context in each factor.
_TOKENS_PER_ROW, _FEWEST_ROWS = 1 << 11, 1 << 14
# Training runs one step per doubling of this token count, subject to a minimum number of steps.
_STEP_TOKENS, _FEWEST_STEPS = 1 << 20, 4
# Doubled when a large weight table is streamed to each task, so that fewer tasks have to read it.
_TOKENS_PER_TASK = 1 << 22
_N_FACTORS = 2
# Probabilities per batch, small enough to fit in the CPU cache.
_BATCH_CELLS = 1 << 16
_TOKENS_PER_CHUNK = 3 << 17
_STREAMS_SCHEMA = "n_tokens array<bigint>, symbols binary, slots binary"


class Lexicon(NamedTuple):
    """A bounded vocabulary of frequent words. Each array ends with the out-of-vocabulary value."""

    head: pd.Index
    """Word hashes, in descending order of frequency."""
    counts: np.ndarray
    slots: np.ndarray


class _FactorTargets(NamedTuple):
    """The features and prediction targets of one softmax factor for a range of tokens."""

    rows: np.ndarray
    outcomes: np.ndarray
    priors: np.ndarray
    given: np.ndarray
    """Each token's row index into ``priors``."""
    sums: np.ndarray
    """Accumulator for each token's softmax denominator, summed across column blocks."""

    def odds(
        self, columns: slice, exp_weights: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each token batch with its unnormalised probabilities for one column block."""
        priors = np.ascontiguousarray(self.priors[:, columns])
        batch_size = _BATCH_CELLS // priors.shape[1]
        for start in range(0, len(self.outcomes), batch_size):
            batch = slice(start, start + batch_size)
            odds = priors.take(self.given[batch], axis=0)
            for row_ids in self.rows[:, batch]:
                odds *= exp_weights.take(row_ids, axis=0)
            yield batch, odds

    def chosen(
        self, columns: slice, batch: slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch's tokens whose outcome is in ``columns``, and its offset there."""
        outcomes = self.outcomes[batch]
        token_indices = np.flatnonzero(
            (outcomes >= columns.start) & (outcomes < columns.stop)
        )
        return token_indices, outcomes[token_indices] - columns.start


def _row_sums(odds: np.ndarray) -> np.ndarray:
    return odds @ np.ones(odds.shape[1], np.float32)


def _compute_feature_counts(
    target_slices: Iterable[_FactorTargets],
    columns: slice,
    exp_weights: np.ndarray,
    has_sums: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each weight's observed count and its expected count, scaled by ``COUNT_UNIT``."""
    n_rows, width = exp_weights.shape
    observed_counts = np.zeros((n_rows, width), np.uint32)
    # Pack two outcomes into a complex number to scatter-add both at once. The rows of each pair
    # are contiguous, so they stay in the CPU cache for a whole slice of tokens.
    expected_counts = np.zeros((width // 2, n_rows), np.complex64)
    buffer = np.empty((width // 2, _TOKENS_PER_CHUNK), np.complex64)
    for targets in target_slices:
        scaled_probs = buffer[:, : len(targets.outcomes)]
        for batch, odds in targets.odds(columns, exp_weights):
            odds *= (
                COUNT_UNIT / (targets.sums[batch] if has_sums else _row_sums(odds))
            )[:, None]
            scaled_probs[:, batch] = odds.view(np.complex64).T
        token_indices, outcomes = targets.chosen(columns)
        for row_ids in map(np.intp, targets.rows):
            np.add.at(
                observed_counts.ravel(),
                row_ids[token_indices] * width + outcomes,
                np.uint32(1),
            )
            for totals, pair in zip(expected_counts, scaled_probs):
                np.add.at(totals, row_ids, pair)
    # The weights are no longer needed, so reuse their buffer for the expected counts.
    exp_weights.view(np.complex64)[:] = expected_counts.T
    return observed_counts, np.rint(exp_weights, out=exp_weights)


class Features(NamedTuple):
    """The feature hashing that maps tokens to weight rows, and the unigram prior over slots."""

    contexts: Sequence[Sequence[int]]
    hash_rows: int
    slot_mass: np.ndarray
    """The total smoothed word count of each slot, with one row per class."""

    @property
    def factor_rows(self) -> int:
        """The number of weight rows per factor."""
        return len(self.contexts) * self.hash_rows

    def rows(self, chunk: pa.StructScalar, prior_ids: np.ndarray) -> np.ndarray:
        """Return a chunk's weight row indices within a factor, indexed by context and token."""
        n_tokens = chunk["n_tokens"].values.to_numpy()
        symbols = unpack(chunk["symbols"].as_py())
        starts = lengths_to_offsets(n_tokens)[:-1]
        hashes = mix_hash64(symbols).astype(np.uint32)
        rows = np.empty(
            (len(self.contexts), len(hashes)), np.min_scalar_type(self.factor_rows)
        )
        for context_index, lags in enumerate(self.contexts):
            context_hash = np.zeros_like(hashes)
            for lag in lags:
                lagged = np.roll(hashes, lag)
                for position in range(lag):
                    lagged[starts[n_tokens > position] + position] = 0
                context_hash = context_hash * 3 + lagged
            context_hash += prior_ids
            # In NumPy, floor division by a constant is several times faster than modulo.
            rows[context_index] = (
                context_hash - context_hash // self.hash_rows * self.hash_rows
            )
            rows[context_index] += context_index * self.hash_rows
        return rows

    def choices(self, chunk: pa.StructScalar, factor: int) -> list[_FactorTargets]:
        """Return a chunk's class (factor 0) or slot (factor 1) targets, in bounded slices."""
        slot_probs = np.float32(self.slot_mass / self.slot_mass.sum())
        slots = unpack(chunk["slots"].as_py())
        index_dtype = np.min_scalar_type(len(slot_probs))
        classes = slots // len(slot_probs)
        if factor == 0:
            outcomes, priors, prior_ids = (
                classes,
                slot_probs.sum(axis=1)[None],
                0 * classes,
            )
        else:
            outcomes, priors, prior_ids = (
                slots - classes * len(slot_probs),
                slot_probs,
                classes,
            )
        outcomes, prior_ids = outcomes.astype(index_dtype), prior_ids.astype(
            index_dtype
        )
        rows = self.rows(chunk, prior_ids)
        sums = np.zeros(len(slots), np.float32)
        spans = (
            slice(start, start + _TOKENS_PER_CHUNK)
            for start in range(0, len(slots), _TOKENS_PER_CHUNK)
        )
        return [
            _FactorTargets(
                rows[:, span], outcomes[span], priors, prior_ids[span], sums[span]
            )
            for span in spans
        ]

    def counts(self, view: TaskView) -> Iterator[FeatureCounts]:
        """Yield a task's observed and expected feature counts, one column block at a time."""
        for factor in range(_N_FACTORS):
            yield from self._factor_counts(view, factor)

    def context_gains(self, view: TaskView) -> Iterator[pa.RecordBatch]:
        """Yield each text's log10 likelihood ratio of the full model to the unigram model."""
        chunk_offsets = [
            lengths_to_offsets(chunk["n_tokens"].values.to_numpy())
            for chunk in view.chunks
        ]
        scores = [
            self._factor_scores(view, factor, chunk_offsets)
            for factor in range(_N_FACTORS)
        ]
        for chunk, offsets, *factor_scores in zip(view.chunks, chunk_offsets, *scores):
            inverse_priors = (
                self.slot_mass.sum()
                / self.slot_mass.ravel()[unpack(chunk["slots"].as_py())]
            )
            gains = np.add.reduceat(np.log10(inverse_priors), offsets[:-1]) + sum(
                factor_scores
            )
            gains_array = to_list_array(gains, [len(gains)])
            yield pa.record_batch({"chunk": [chunk["chunk"]], "gains": gains_array})

    def _located(
        self, view: TaskView, factor: int
    ) -> tuple[Iterable[list], np.ndarray | None]:
        """Return each chunk's targets and the factor's rows they index into, or None for all rows.

        Targets reused across column blocks are cached; otherwise they are computed lazily.
        """
        chunk_targets = (self.choices(chunk, factor) for chunk in view.chunks)
        if not view.is_split:
            return chunk_targets, None
        chunk_targets = list(chunk_targets)
        is_used = np.zeros(self.factor_rows, bool)
        for targets in chain(*chunk_targets):
            is_used[targets.rows] = True
        row_numbers = np.cumsum(is_used, dtype=np.min_scalar_type(self.factor_rows))
        for targets in chain(*chunk_targets):
            targets.rows[:] = row_numbers[targets.rows] - 1
        return chunk_targets, np.flatnonzero(is_used)

    def _factor_counts(self, view: TaskView, factor: int) -> Iterator[FeatureCounts]:
        chunk_targets, used_rows = self._located(view, factor)
        if view.is_split:
            for columns, exp_weights in view.sweep(factor, used_rows):
                for targets in chain(*chunk_targets):
                    for batch, odds in targets.odds(columns, exp_weights):
                        targets.sums[batch] += _row_sums(odds)
        rows = factor * self.factor_rows + (
            np.arange(self.factor_rows) if used_rows is None else used_rows
        )
        for columns, exp_weights in view.sweep(factor, used_rows):
            target_slices = chain.from_iterable(chunk_targets)
            yield FeatureCounts(
                rows,
                columns,
                *_compute_feature_counts(
                    target_slices, columns, exp_weights, view.is_split
                ),
            )

    def _factor_scores(
        self, view: TaskView, factor: int, chunk_offsets: list[np.ndarray]
    ) -> list[np.ndarray]:
        """Return each text's log10 probability under one factor, with one array per chunk."""
        chunk_targets, used_rows = self._located(view, factor)
        scores = [np.zeros(len(offsets) - 1) for offsets in chunk_offsets]
        for columns, exp_weights in view.sweep(factor, used_rows):
            for target_slices, offsets, chunk_scores in zip(
                chunk_targets, chunk_offsets, scores
            ):
                log_probs = []
                for targets in target_slices:
                    for batch, odds in targets.odds(columns, exp_weights):
                        targets.sums[batch] += _row_sums(odds)
                        token_indices, outcomes = targets.chosen(columns, batch)
                        log_probs.append(np.zeros(len(odds)))
                        log_probs[-1][token_indices] = np.log10(
                            odds[token_indices, outcomes], dtype=float
                        )
                        if columns.stop == len(self.slot_mass):
                            log_probs[-1] -= np.log10(targets.sums[batch], dtype=float)
                chunk_scores += np.add.reduceat(np.concatenate(log_probs), offsets[:-1])
        return scores


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Weights and rare words scale with the corpus, so they stay in DataFrames."""

    lexicon: Lexicon
    features: Features
    weights: WeightMatrix
    rare_words: DataFrame
    train_tokens: int


def train_language_model(
    docs: DataFrame,
    contexts: Sequence[Sequence[int]] = CONTEXTS,
    n_classes: int = 32,
    hash_rows: int | None = None,
    n_steps: int | None = None,
    most_head_words: int = 1 << 22,
) -> LanguageModel:
    """Count the words in all documents, then train for one epoch of mini-batch gradient steps.

    Each step sums the log-likelihood gradient over its mini-batch, so the model is independent of
    input partitioning up to rounding. Null texts are treated as empty, long texts are not
    truncated, and duplicate rows all count. Empty input gives a model with an empty vocabulary.

    Args:
        docs: rows with ``doc_id`` and ``text``, scanned twice. Other columns are ignored.
        contexts: the context features, in the format of :data:`CONTEXTS`.
        n_classes: the number of classes, and of slots per class. Must be even.
        hash_rows: the number of weight rows each context type is hashed into. Defaults to one per
            2,048 training tokens, with a minimum of 16,384.
        n_steps: the number of gradient steps. Defaults to four, plus one for each doubling of the
            training token count starting at 17 million.
        most_head_words: an upper bound on the number of broadcast words. A word is frequent if its
            relative frequency is at least ``1 / most_head_words``.
    """
    if (
        not contexts
        or n_classes < 2
        or n_classes % 2
        or (hash_rows is not None and hash_rows < 1)
    ):
        raise ValueError(
            "give a context, an even number of classes and a hashed row at least"
        )
    spark = docs.sparkSession
    texts = docs.select(row_key().alias("row_key"), F.col("text").cast("string"))
    partial_counts = texts.select("text").mapInArrow(
        with_memory_release(_count_words), "word bigint, ending int, n bigint"
    )
    with lean_transfers(spark):
        word_counts, metrics = observed(
            aggregate_by(partial_counts, ["word"], ending="min(ending)", n="sum(n)"),
            tokens="coalesce(sum(n), 0)",
            words="count(*)",
        )
    n_tokens = metrics["tokens"]
    is_frequent = f"n >= {-(-metrics['tokens'] // most_head_words)}"
    lexicon = _assign_slots(word_counts.where(is_frequent).toArrow(), n_classes**2)
    slot_mass = np.bincount(lexicon.slots, lexicon.counts + SMOOTHING)
    n_rare_words = metrics["words"] - len(lexicon.head)
    slot_mass[-1] += n_tokens - lexicon.counts.sum() + SMOOTHING * n_rare_words
    hash_rows = hash_rows or max(n_tokens // _TOKENS_PER_ROW, _FEWEST_ROWS)
    n_steps = n_steps or max((n_tokens // _STEP_TOKENS).bit_length(), _FEWEST_STEPS)
    features = Features(contexts, hash_rows, slot_mass.reshape(n_classes, -1))

    streams = _partition_streams_by_step(texts, lexicon, n_steps)
    checkpoint = CheckpointSlot()
    weights = WeightMatrix.zeros(
        spark, _N_FACTORS * features.factor_rows, n_classes, _N_FACTORS
    )
    for step in range(n_steps):
        minibatch = streams.where(f"step = {step}").repartition(
            _choose_task_count(weights, n_tokens // n_steps)
        )
        weights = weights.stepped(minibatch, features.counts, checkpoint.store)
    rare_words = word_counts.where(f"NOT {is_frequent}").select("word", "n")
    return LanguageModel(lexicon, features, weights, rare_words, n_tokens)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

    Both scores are log10 probabilities of the untruncated text: ``base_score`` under the smoothed
    unigram model and ``score`` under the full model. Each out-of-vocabulary word gets the
    probability reserved for a single unknown word.

    A null or empty text consists of just the end token. Each input row produces one output row,
    even if its id is null or duplicated, so empty input gives an empty result. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    lexicon_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(model.lexicon))
    features = model.features

    def tokenise_and_score(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in (
            batch[span] for batch in batches for span in iter_slices(batch["text"])
        ):
            tokens = _TokenBatch.of(batch_slice["text"])
            lexicon = Lexicon(*lexicon_broadcast.value)
            unigram_stats = tokens.unigram_figures(lexicon, features.slot_mass.sum())
            texts = pa.record_batch(
                {"doc_id": batch_slice["doc_id"]} | unigram_stats
            ).to_struct_array()
            yield pa.record_batch(
                tokens.stream(lexicon) | {"texts": to_list_array(texts, [len(texts)])}
            )

    tokenised = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text"
    ).mapInArrow(
        with_memory_release(tokenise_and_score),
        f"""{_STREAMS_SCHEMA}, texts array<struct<doc_id: bigint, n_tokens: bigint, n_known: bigint,
            base_score: double, others: array<bigint>, uses: array<int>>>""",
    )
    chunks, metrics = observed(
        with_columns(tokenised, chunk="monotonically_increasing_id()"),
        tokens="coalesce(sum(aggregate(n_tokens, 0L, (total, n) -> total + n)), 0)",
    )
    streams = chunks.drop("texts")
    if not model.weights.is_small:
        streams = streams.repartition(
            _choose_task_count(model.weights, metrics["tokens"])
        )
    with lean_transfers(docs.sparkSession):
        schema = "chunk bigint, gains array<double>"
        chunk_gains = materialize(
            model.weights.apply(streams, features.context_gains, schema)
        )
    gains = chunk_gains.selectExpr("chunk", "posexplode(gains) AS (at, gain)")
    per_text = chunks.selectExpr("chunk", "posexplode(texts) AS (at, text)")
    base_scores = per_text.select("chunk", "at", "text.*")
    # Words outside the lexicon were scored as unknown. Join the rare-word counts to correct this.
    tail_words = base_scores.selectExpr(
        "chunk", "at", "inline(arrays_zip(others, uses)) AS (word, uses)"
    )
    corrections = aggregate_by(
        tail_words.join(model.rare_words.hint("shuffle_hash"), "word"),
        ["chunk", "at"],
        n_rare="sum(uses)",
        credit=f"sum(uses * log10(1 + n / {SMOOTHING}D))",
    )
    return (
        base_scores.join(gains, ["chunk", "at"])
        .join(corrections, ["chunk", "at"], "left")
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + coalesce(n_rare, 0) AS n_known",
            "base_score + coalesce(credit, 0) AS base_score",
            "base_score + coalesce(credit, 0) + gain AS score",
        )
    )


@dataclass(frozen=True)
class _TokenBatch:
    """The dictionary-encoded tokens of a batch of texts."""

    words: np.ndarray
    """The hash of each distinct token."""
    endings: np.ndarray
    codes: np.ndarray
    """Each token's index in ``words``."""
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenBatch:
        words = WordBatch.of(pc.ascii_lower(texts))
        # The end token is represented by the empty string, which cannot collide with a word.
        vocabulary = pa.concat_arrays(
            [words.vocabulary, pa.array([""], words.vocabulary.type)]
        )
        suffixes = pc.binary_slice(
            vocabulary.cast(pa.large_binary()), -2
        ).dictionary_encode()
        suffix_buckets = (hash_strings(suffixes.dictionary) % _ENDINGS).astype(
            np.int32
        )[suffixes.indices]
        codes = np.insert(
            words.codes, lengths_to_offsets(words.counts)[1:], len(words.vocabulary)
        )
        return cls(
            hash_strings(vocabulary).view(np.int64),
            suffix_buckets,
            codes,
            words.counts + 1,
        )

    def stream(self, lexicon: Lexicon) -> dict[str, pa.Array]:
        """Encode the batch as a single row holding each token's context symbol and target slot."""
        word_ids = lexicon.head.get_indexer(self.words)
        symbols = np.where(
            lexicon.counts[word_ids] >= _CONTEXT_COUNT,
            _ENDINGS + word_ids,
            self.endings,
        )
        return {
            "n_tokens": to_list_array(self.counts, [len(self.counts)]),
            "symbols": pa.array([pack(symbols[self.codes])]),
            "slots": pa.array([pack(lexicon.slots[word_ids][self.codes])]),
        }

    def unigram_figures(
        self, lexicon: Lexicon, total_mass: float
    ) -> dict[str, pa.Array]:
        """Return each text's unigram score under the lexicon and its out-of-lexicon word counts."""
        counts = lexicon.counts[lexicon.head.get_indexer(self.words)]
        starts = lengths_to_offsets(self.counts)[:-1]
        is_head = (counts > 0)[self.codes]
        log_probs = np.log10((counts + SMOOTHING) / total_mass)
        text_ids = np.repeat(np.arange(len(starts)), self.counts)
        tail_text_ids, tail_codes, tail_counts = count_pairs(
            text_ids[~is_head], self.codes[~is_head]
        )
        n_tail_words = np.bincount(tail_text_ids, minlength=len(starts))
        return {
            "n_tokens": pa.array(self.counts),
            "n_known": pa.array(np.add.reduceat(is_head, starts)),
            "base_score": pa.array(np.add.reduceat(log_probs[self.codes], starts)),
            "others": to_list_array(self.words[tail_codes], n_tail_words),
            "uses": to_list_array(tail_counts.astype(np.int32), n_tail_words),
        }


def _choose_task_count(weights: WeightMatrix, n_tokens: int) -> int:
    tokens_per_task = _TOKENS_PER_TASK if weights.is_small else 2 * _TOKENS_PER_TASK
    return max(
        n_tokens // tokens_per_task,
        weights.segments.sparkSession.sparkContext.defaultParallelism,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return sum_counts_in_partition(
        pa.table(
            {
                "word": tokens.words,
                "ending": tokens.endings,
                "n": np.bincount(tokens.codes),
            }
        )
        for tokens in map(_TokenBatch.of, iter_text_slices(batches))
    )


def _assign_slots(frequent_words: pa.Table, n_slots: int) -> Lexicon:
    """Dedicate three quarters of the slots to the top words and bucket other words by suffix."""
    frequent_words = frequent_words.sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    ranks = np.arange(len(frequent_words))
    n_dedicated = (n_slots - 1) * 3 // 4
    shared_slots = n_dedicated + frequent_words["ending"].to_numpy() % (
        n_slots - 1 - n_dedicated
    )
    slots = np.append(np.where(ranks < n_dedicated, ranks, shared_slots), n_slots - 1)
    return Lexicon(
        pd.Index(frequent_words["word"].to_numpy()),
        np.append(frequent_words["n"], 0),
        slots,
    )


def _partition_streams_by_step(
    texts: DataFrame, lexicon: Lexicon, n_steps: int
) -> DataFrame:
    """Tokenise the texts once and write the chunks to Parquet, partitioned by training step."""
    spark = texts.sparkSession
    lexicon_broadcast = spark.sparkContext.broadcast(tuple(lexicon))
    path = scratch_path(spark, "tokens")

    def tokenise_by_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, step in (
            (batch, step) for batch in batches for step in range(n_steps)
        ):
            step_texts = batch["text"].filter(
                batch["row_key"].to_numpy() % n_steps == step
            )
            for span in iter_slices(step_texts):
                stream = _TokenBatch.of(step_texts[span]).stream(
                    Lexicon(*lexicon_broadcast.value)
                )
                yield pa.record_batch(stream | {"step": [step]})

    streams = texts.mapInArrow(
        with_memory_release(tokenise_by_step), f"{_STREAMS_SCHEMA}, step bigint"
    )
    streams.write.partitionBy("step").parquet(path)
    return spark.read.schema(streams.schema).parquet(path)
