"""Quality filtering by weak supervision.

Each rule is a labelling function that votes good, votes bad, or abstains. Rule accuracies are
estimated without labels by running expectation-maximisation on the votes (Dawid and Skene, 1979).
Documents are then scored by their posterior probability of being good, so a single weak negative
vote does not drop a document, as it would if every rule had to pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.sql import literal
from paceline.llm.arrays import count_pairs, mix_hash64, rolling_hashes
from paceline.llm.frames import wrap_rows, unwrap_rows
from paceline.llm.words import WordBatch, compute_text_metrics


class Rule(NamedTuple):
    """A pair of SQL predicates on a document's signals. The rule abstains if neither is true."""

    name: str
    bad_if: str
    good_if: str

    @classmethod
    def on_share(
        cls,
        name: str,
        numerator: str,
        denominator: str,
        *,
        good_below: float,
        bad_above: float,
    ):
        """Create a rule that votes bad on a high ratio of two signals and good on a low one."""
        return cls(
            name,
            f"{numerator} > {bad_above} * {denominator}",
            f"{numerator} < {good_below} * {denominator}",
        )

    def choose(self, bad_value: float, good_value: float) -> str:
        """Return a SQL expression that maps the vote to a value, or to 0 if the rule abstains."""
        return (
            f"CASE WHEN {self.bad_if} THEN {literal(bad_value)} "
            f"WHEN {self.good_if} THEN {literal(good_value)} ELSE 0 END"
        )


RULES = (
    Rule("length", "n_words < 20", "n_words >= 50"),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
        "word_chars > 3 * n_words AND word_chars < 9 * n_words",
    ),
    # Prose in any alphabetic language contains short function words; keyword lists do not.
    Rule(
        "function_words",
        "n_short_words < 0.03 * n_words",
        "n_short_words > 0.15 * n_words",
    ),
    Rule.on_share("symbols", "n_symbols", "n_words", good_below=0.05, bad_above=0.3),
    Rule.on_share(
        "non_letters", "n_non_letters", "word_chars", good_below=0.12, bad_above=0.25
    ),
    Rule.on_share(
        "odd_words", "n_odd_words", "n_words", good_below=0.15, bad_above=0.35
    ),
    Rule.on_share(
        "capitals", "n_capital_words", "n_words", good_below=0.15, bad_above=0.4
    ),
    Rule.on_share(
        "top_word", "top_word_count", "n_words", good_below=0.15, bad_above=0.3
    ),
    Rule.on_share(
        "repeats", "n_repeat_words", "n_words", good_below=0.1, bad_above=0.3
    ),
    Rule.on_share(
        "repeated_lines", "n_dup_lines", "n_lines", good_below=0.1, bad_above=0.5
    ),
)
# Hard filter for documents that are too short or too repetitive, regardless of the rule votes.
BASE_FAILURE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_non_letters",
    "n_short_words",
    "n_odd_words",
    "n_capital_words",
    "top_word_count",
)
REPEAT_WINDOW = 8
# Fitting collects one row per vote pattern to the driver. This is the maximum for twelve rules.
MAX_VOTE_PATTERNS = 3**12

_SYMBOL_PATTERN = "[#*$%&|<>]"
# Letters or digits, optionally joined by single punctuation marks, plus surrounding punctuation.
_ORDINARY_WORD_PATTERN = r"^\pP?[\pL\pM\pN]+(?:\pP[\pL\pM\pN]+)*\pP?[.,\x22)\p{Pf}]?$"
# Priors: the fraction of good documents, vote accuracy on bad and on good documents, and the prior
# weight as a pseudo-count. Accuracy on bad documents is low as each rule detects only one defect.
_PRIOR_GOOD = 0.8
_PRIOR_ACCURACY = np.array([[0.5], [0.97]])
_PRIOR_WEIGHT = 10
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelModel:
    """The fitted fraction of good documents and per-class accuracy of each rule."""

    rules: Sequence[Rule]
    share_good: float
    accuracy_on_bad: Sequence[float]
    accuracy_on_good: Sequence[float]

    def posterior(self) -> Column:
        """Return the posterior probability that a document is good, given the rule votes."""
        log_odds = [literal(float(np.log(self.share_good / (1 - self.share_good))))]
        for rule, bad_accuracy, good_accuracy in zip(
            self.rules, self.accuracy_on_bad, self.accuracy_on_good
        ):
            bad_weight, good_weight = np.log(
                [(1 - good_accuracy) / bad_accuracy, good_accuracy / (1 - bad_accuracy)]
            ).tolist()
            log_odds.append(rule.choose(bad_weight, good_weight))
        return F.expr(f"1 / (1 + exp(-({' + '.join(log_odds)})))")


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the :data:`SIGNALS` columns, computed over each full ``text`` without a shuffle.

    All counts are 0 for a null or empty text. Rows are processed independently, so duplicates and
    null ids are preserved. Existing columns with the name of a signal are replaced.
    """
    return unwrap_rows(wrap_rows(docs, _build_signals_column()), *SIGNALS)


def fit_label_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies from the votes on all rows. Empty input returns the priors."""
    vote_pattern = F.expr(f"array({', '.join(rule.choose(-1, 1) for rule in rules)})")
    pattern_counts = signals.groupBy(vote_pattern).count().take(MAX_VOTE_PATTERNS + 1)
    if len(pattern_counts) > MAX_VOTE_PATTERNS:
        raise ValueError(
            f"the rules vote in over {MAX_VOTE_PATTERNS} patterns; use fewer rules"
        )
    votes = np.array([votes for votes, _ in pattern_counts]).reshape(-1, len(rules))
    share_good, accuracy = _run_expectation_maximisation(
        votes, np.array([count for _, count in pattern_counts])
    )
    return LabelModel(tuple(rules), share_good, *map(tuple, accuracy.tolist()))


def with_verdicts(
    signals: DataFrame, model: LabelModel, min_quality: float = 0.5
) -> DataFrame:
    """Add ``quality``, ``base_failed`` and ``kept``, replacing existing columns of those names.

    A document is kept if :data:`BASE_FAILURE` is false and its quality is at least ``min_quality``.
    """
    scored = signals.withColumns(
        {"quality": model.posterior(), "base_failed": F.expr(BASE_FAILURE)}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_quality)
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Fit a label model on all documents and return those that pass, with columns unchanged.

    Texts are scanned twice and never shuffled. Null and empty texts are dropped, and duplicates are
    either all kept or all dropped.
    """
    signals = wrap_rows(docs, _build_signals_column())
    scored = with_verdicts(signals, fit_label_model(signals, rules), min_quality)
    return unwrap_rows(scored.filter("kept"))


def _run_expectation_maximisation(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Estimate the fraction of good documents and each rule's accuracy on bad and good ones."""
    correct = np.stack([votes < 0, votes > 0]).astype(float)
    incorrect = correct[::-1]
    share_good = _PRIOR_GOOD
    accuracy = np.repeat(_PRIOR_ACCURACY, votes.shape[1], axis=1)
    for _ in range(_MAX_ITERATIONS):
        log_joint = (
            np.log([[1 - share_good], [share_good]])
            + np.einsum("cpr,cr->cp", correct, np.log(accuracy))
            + np.einsum("cpr,cr->cp", incorrect, np.log1p(-accuracy))
        )
        expected_counts = counts * np.exp(log_joint - np.logaddexp(*log_joint))
        n_correct = (
            np.einsum("cp,cpr->cr", expected_counts, correct)
            + _PRIOR_WEIGHT * _PRIOR_ACCURACY
        )
        n_votes = expected_counts @ (votes != 0) + _PRIOR_WEIGHT
        n_good = expected_counts[1].sum() + _PRIOR_WEIGHT * _PRIOR_GOOD
        share_good = float(n_good / (counts.sum() + _PRIOR_WEIGHT))
        accuracy, previous_accuracy = n_correct / n_votes, accuracy
        if np.allclose(accuracy, previous_accuracy, rtol=0, atol=1e-9):
            break
    return share_good, accuracy


def _build_signals_column() -> Column:
    return compute_text_metrics(
        F.col("text"), _compute_signals, ", ".join(f"{name} bigint" for name in SIGNALS)
    )


def _compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = WordBatch.of(texts)
    vocabulary = words.vocabulary
    word_lengths = pc.utf8_length(vocabulary)
    is_ordinary = pc.match_substring_regex(vocabulary, _ORDINARY_WORD_PATTERN)
    n_lines, n_distinct_lines = _count_lines(texts)
    text_indices, _, term_frequencies = count_pairs(words.text_of, words.codes)
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, text_indices, term_frequencies)
    return {
        "n_words": words.counts,
        "word_chars": words.total(word_lengths),
        "n_symbols": words.total(pc.count_substring_regex(vocabulary, _SYMBOL_PATTERN)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_non_letters": words.total(
            pc.count_substring_regex(vocabulary, r"[^\pL\pM]")
        ),
        "n_short_words": words.total(
            pc.and_(is_ordinary, pc.less_equal(word_lengths, 3))
        ),
        "n_odd_words": words.total(pc.invert(is_ordinary)),
        "n_capital_words": words.total(pc.utf8_is_upper(vocabulary)),
        "top_word_count": top_word_count,
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct number of non-blank lines in each text."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    distinct_line_text_indices, _, _ = count_pairs(text_indices, codes)
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        distinct_line_text_indices, minlength=len(texts)
    )


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    # Include the text index in the hash so that n-grams from different texts do not match.
    ngram_hashes = rolling_hashes(
        mix_hash64(words.text_of << 32 | words.codes), REPEAT_WINDOW
    )
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    starts = np.concatenate([order[duplicate_indices], order[duplicate_indices + 1]])
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return np.bincount(words.text_of[is_covered], minlength=len(words.counts))
