"""Keep good texts by weighing rules that vote, instead of demanding that all pass.

Every rule votes for a text, against it or abstains. How far each rule can be
trusted is not set by hand: expectation-maximisation estimates, from how the
rules agree over the whole corpus, the share of good texts and each rule's
accuracy. A text's quality is the posterior probability that it is good.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """SQL conditions over the text measurements. ``against`` wins where both hold."""

    name: str
    against: str
    in_favour: str


RULES = [
    Rule("length", "n_words < 20", "n_words >= 40"),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    Rule("symbol density", "n_symbols > 0.05 * word_chars", "n_symbols <= 0.01 * word_chars and n_words > 0"),
    Rule("repetition", "n_repeat_words > 0.5 * n_words", "n_repeat_words <= 0.05 * n_words"),
    Rule("sentences", "n_words >= 40 and (n_sentence_ends > 0.5 * n_words or n_sentence_ends < 0.01 * n_words)",
         "n_sentence_ends between 0.03 * n_words and 0.3 * n_words"),
    Rule("vocabulary", "n_distinct_words < 0.3 * least(n_words, 1000)", "n_distinct_words >= 0.5 * least(n_words, 1000)"),
    Rule("lines", "n_dup_lines > 0.5 * n_lines", "n_dup_lines <= 0.1 * n_lines and n_lines > 0"),
    Rule("word length", "word_chars < 2.5 * n_words or word_chars > 12 * n_words", "word_chars between 3.5 * n_words and 8 * n_words"),
    Rule("digits", "n_digits > 0.2 * word_chars", "n_digits <= 0.05 * word_chars and n_words > 0"),
]


@dataclass(frozen=True)
class VoteModel:
    """The share of good texts and, for each rule, how often it votes against a
    good text (``false_alarms``) and against a bad one (``catches``)."""

    good_share: float
    false_alarms: tuple[float, ...]
    catches: tuple[float, ...]


def votes_of(rules: Sequence[Rule]) -> Column:
    """An array with 1, -1 or 0 for each rule: in favour, against, abstaining."""
    return F.array(*(
        F.when(F.expr(r.against), -1).when(F.expr(r.in_favour), 1).otherwise(0).cast("int") for r in rules
    ))


def fit_votes(votes: DataFrame, column: str = "votes", rounds: int = 200) -> VoteModel:
    """Estimate the model by expectation-maximisation over all rows of ``votes``.

    Equal vote patterns are counted first, and n rules have at most 3**n
    patterns, whatever the number of texts. Rules are written so that good texts
    seldom fail them, so false alarms are held to at most 2 in 100 and catches to
    at least 5 in 100; a rule can't turn into its opposite. Abstaining says
    nothing. An empty table gives a model without rules.
    """
    counted = votes.groupBy(column).count().collect()
    if not counted:
        return VoteModel(0.9, (), ())
    patterns = np.array([r[0] for r in counted], float)
    weight = np.array([r[1] for r in counted], float)
    against, voted = patterns < 0, patterns != 0
    good, alarms, catches = 0.9, np.full(patterns.shape[1], 0.01), np.full(patterns.shape[1], 0.4)
    for _ in range(rounds):
        odds = np.log(good / (1 - good)) + against @ np.log(alarms / catches) + (voted & ~against) @ np.log((1 - alarms) / (1 - catches))
        is_good = weight / (1 + np.exp(-odds))
        is_bad = weight - is_good
        alarms = np.clip((is_good @ against + 0.01) / (is_good @ voted + 1), 0.0005, 0.02)
        catches = np.clip((is_bad @ against + 0.4) / (is_bad @ voted + 1), 0.05, 0.95)
        good = float(np.clip(is_good.sum() / weight.sum(), 0.05, 0.99))
    return VoteModel(good, tuple(alarms.tolist()), tuple(catches.tolist()))


def good_probability(votes: Column, model: VoteModel) -> Column:
    """The posterior probability that a text with these votes is good."""
    odds = F.lit(float(np.log(model.good_share / (1 - model.good_share))))
    for i, (alarm, catch) in enumerate(zip(model.false_alarms, model.catches)):
        odds = odds + F.when(votes[i] < 0, float(np.log(alarm / catch))).when(
            votes[i] > 0, float(np.log((1 - alarm) / (1 - catch)))
        ).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def judge_texts(measured: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5) -> DataFrame:
    """Add ``votes``, ``good_probability`` and ``is_good`` to measured texts.

    ``measured`` has the columns that ``measure_texts`` returns. It is written
    to the checkpoint folder, because it is read twice: to fit the votes and to
    judge. Every row is judged, empty texts and repeated rows too.
    """
    voted = measured.withColumn("votes", votes_of(rules)).checkpoint()
    probability = good_probability(F.col("votes"), fit_votes(voted))
    return voted.withColumn("good_probability", probability).withColumn("is_good", F.col("good_probability") >= threshold)
