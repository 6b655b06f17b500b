"""Score text quality with weak supervision: rules vote or abstain, and a label model learns each rule's accuracy.

No labels are needed. Expectation-maximisation finds the accuracies that best explain where the rules agree
and disagree (Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates", 1979). Each text is then
scored by its posterior probability of being good, so a single unreliable rule cannot reject it.
"""

import functools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.llm.batches import Words, to_object_array, map_values
from trailmart.llm.columns import to_valid_text, expand_struct

GOOD, ABSTAIN, BAD = 1, 0, -1
REPEAT_WINDOW_WORDS = 8
# The model is fitted to counts of vote patterns, and there can be up to 3 ** MAX_RULES patterns.
MAX_RULES = 12
# Prior on each rule's accuracy, and its weight as a pseudo-count of votes. It also determines which class is good.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 10
MAX_STEPS, TOLERANCE = 500, 1e-9
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lettered_words",
    "n_capital_words",
    "n_plain_words",
    "n_sentence_ends",
    "n_top_word",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


class QualityRule(NamedTuple):
    """A labelling rule on a SQL metric. Votes good within `good`, bad outside `tolerable`, and otherwise abstains."""

    name: str
    measure: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Return GOOD, BAD or ABSTAIN. A null metric gives ABSTAIN."""
        metric = F.expr(self.measure)
        return (
            F.when(metric.between(*self.good), GOOD)
            .when(~metric.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("length", "n_words", (50, np.inf), (20, np.inf)),
    QualityRule("word_length", "try_divide(word_chars, n_words)", (3, 7), (2, 10)),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    QualityRule(
        "letters", "try_divide(n_lettered_words, n_words)", (0.95, 1), (0.8, 1)
    ),
    QualityRule(
        "shouting", "try_divide(n_capital_words, n_words)", (0, 0.05), (0, 0.2)
    ),
    QualityRule(
        "plain_words", "try_divide(n_plain_words, n_words)", (0.9, 1), (0.75, 1)
    ),
    QualityRule(
        "sentences", "try_divide(n_sentence_ends, n_words)", (0.03, 0.25), (0.01, 0.5)
    ),
    QualityRule(
        "dominant_word", "try_divide(n_top_word, n_words)", (0, 0.12), (0, 0.25)
    ),
    QualityRule(
        "repeated_passages", "try_divide(n_repeat_words, n_words)", (0, 0.05), (0, 0.2)
    ),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.3)
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Label model parameters: the fraction of good texts, and each rule's accuracy when voting on each class."""

    rules: Sequence[QualityRule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Add `votes` (one per rule) and `quality` (the posterior probability that the text is good)."""
        prior, *weights = self._log_odds()
        terms = [
            F.element_at(
                F.lit([bad_weight, 0.0, good_weight]), F.col("votes")[index] + 2
            )
            for index, (good_weight, bad_weight) in enumerate(
                np.transpose(weights).tolist()
            )
        ]
        with_votes = statistics.withColumn(
            "votes", F.array(*[rule.vote() for rule in self.rules])
        )
        return with_votes.withColumn(
            "quality", 1 / (1 + F.exp(-sum(terms, F.lit(prior))))
        )

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of a good text, and the log-odds added by each rule's good and bad votes."""
        sensitivity = self.accuracy_on_good
        specificity = self.accuracy_on_bad
        prior = float(np.log(self.good_share / (1 - self.good_share)))
        return (
            prior,
            np.log(sensitivity / (1 - specificity)),
            np.log((1 - sensitivity) / specificity),
        )

    @classmethod
    def fit(
        cls, statistics: DataFrame, rules: Sequence[QualityRule] = RULES
    ) -> "LabelModel":
        """Fit to the votes on every row, in one pass that shuffles only counts. Empty input returns the prior."""
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"give 1 to {MAX_RULES} rules")
        vote_counts = statistics.groupBy(
            *[rule.vote().alias(f"vote_{n}") for n, rule in enumerate(rules)]
        ).count()
        patterns = np.column_stack(
            [column.to_numpy() for column in vote_counts.toArrow().columns]
        )
        patterns = patterns[np.lexsort(patterns.T)]
        good_votes = patterns[:, :-1] == GOOD
        bad_votes = patterns[:, :-1] == BAD
        counts = patterns[:, -1]

        def estimate_accuracy(weights: np.ndarray, correct: np.ndarray) -> np.ndarray:
            return (weights @ correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
                weights @ (good_votes | bad_votes) + PRIOR_VOTES
            )

        # Initialise EM by labelling a text good only if no rule votes bad.
        posterior = (~bad_votes.any(axis=1)).astype(float)
        for _ in range(MAX_STEPS):
            n_good = counts * posterior
            n_bad = counts * (1 - posterior)
            model = cls(
                rules,
                (n_good.sum() + 1) / (counts.sum() + 2),
                estimate_accuracy(n_good, good_votes),
                estimate_accuracy(n_bad, bad_votes),
            )
            prior, good_weights, bad_weights = model._log_odds()
            previous = posterior
            posterior = 1 / (
                1
                + np.exp(-(prior + good_votes @ good_weights + bad_votes @ bad_weights))
            )
            if np.allclose(previous, posterior, rtol=0, atol=TOLERANCE):
                break
        return model


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the STATISTICS columns for each full text, splitting words on ASCII whitespace. Does not shuffle.

    - word_chars counts code points in words, and n_symbols counts the characters `#*$%&|<>`.
    - Lettered words contain a letter. Capital words have at least two uppercase letters and no lowercase ones.
      Plain words are alphanumeric with ordinary punctuation. n_top_word is the count of the most frequent word.
    - n_repeat_words counts words in any repeated n-gram of REPEAT_WINDOW_WORDS words, including its first occurrence.
    - n_lines counts non-blank lines, and n_dup_lines counts those that duplicate an earlier line.

    All are 0 for a null or empty text. Rows are processed independently, so duplicate rows get equal values.
    """
    result_type = ", ".join(f"{name} long" for name in STATISTICS)
    return expand_struct(
        docs, map_values(to_valid_text(text), result_type, lambda: _compute_statistics)
    )


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, text: str = "text"
) -> DataFrame:
    """Add the statistics, `votes` and `quality` using a model fitted to the same documents. Reads the input twice."""
    statistics = with_text_statistics(docs, text)
    return LabelModel.fit(statistics, rules).score(statistics)


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    end_offsets = np.cumsum(words.counts)

    def sum_by_text(word_values: pa.Array) -> np.ndarray:
        prefix_sums = np.concatenate(
            [[0], np.cumsum(to_object_array(word_values)[words.codes])]
        )
        return prefix_sums[end_offsets] - prefix_sums[end_offsets - words.counts]

    matches = functools.partial(pc.match_substring_regex, words.vocabulary)
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in to_object_array(texts.cast(pa.binary()))
    ]
    values = {
        "n_words": words.counts,
        "word_chars": sum_by_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_by_text(
            pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
        ),
        "n_lettered_words": sum_by_text(matches(r"\pL")),
        "n_capital_words": sum_by_text(matches(r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$")),
        "n_plain_words": sum_by_text(
            matches(
                r"""^["'(\p{Pi}¿¡]?[\pL\pM\pN]+(['’.,-][\pL\pM\pN]+)*\pP?["')\p{Pf}.,]?$"""
            )
        ),
        "n_sentence_ends": sum_by_text(matches(r"""[^.!?][.!?。]["')\p{Pf}]?$""")),
        "n_top_word": [
            _longest_run(np.sort(codes))
            for codes in np.split(words.codes, end_offsets[:-1])
        ],
        "n_repeat_words": [
            _count_words_in_repeats(hashes)
            for hashes in words.window_hashes(REPEAT_WINDOW_WORDS)
        ],
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
    }
    return pa.StructArray.from_arrays(
        [pa.array(values[name], pa.int64()) for name in STATISTICS], STATISTICS
    )


def _longest_run(sorted_values: np.ndarray) -> int:
    return int(
        (
            sorted_values.searchsorted(sorted_values, "right")
            - np.arange(len(sorted_values))
        ).max(initial=0)
    )


def _count_words_in_repeats(hashes: np.ndarray) -> int:
    """Count the words covered by repeated n-grams, given the n-gram hashes in text order."""
    sorted_hashes = np.sort(hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(
        duplicates.take(duplicates.searchsorted(hashes), mode="clip") == hashes
    )
    return (
        int(np.diff(starts).clip(max=REPEAT_WINDOW_WORDS).sum()) + REPEAT_WINDOW_WORDS
    )
