"""Score texts for toxicity with a string-kernel support vector machine.

The kernel compares two words by the three-letter subsequences that they share.
Letters of a subsequence need not be neighbours; each letter skipped halves its
weight. An insult is therefore recognised with letters inserted or left out,
with other endings, and when it is spelled out letter by letter.

As the kernel is a sum over subsequences, the machine is trained as one weight
per subsequence, which takes any number of insults, and scoring a text is a sum
of table lookups over its letters. A text is as toxic as its worst word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsage.llm.textbatch import NOT_SPACE, PAD, Texts, find_words, pieces

_SIZE = 64
#: Letter codes: a-z, then the letters of Latin-1 by their last byte; 0 is skipped.
LETTERS = np.zeros(256, np.int32)
LETTERS[0x61:0x7B] = LETTERS[0x41:0x5B] = np.arange(1, 27)
LETTERS[0x80:0xC0] = np.tile(np.arange(27, 59), 2)
#: Digits and signs written for letters.
for _sign, _letter in {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}.items():
    LETTERS[ord(_sign)] = LETTERS[ord(_letter)]
#: Steps from the first letter of a subsequence to the second and third, with its weight.
STEPS = [(j, k, np.float32(0.5 ** (k - 2))) for k in range(2, 6) for j in range(1, k)]
#: Times that clean words which look like insults are added to the training.
HARD_ROUNDS = 1
#: Squared length that a word is given at least: one or two subsequences are no insult.
SHORTEST = 2.5


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` of all subsequences; ``slope`` and ``offset`` turn a text's worst word into a probability."""

    weights: np.ndarray
    slope: float
    offset: float


def letters_of(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letter codes of all words, the word that each letter is in, and each word's text.

    Words of one character in a row are one word: someone spelled it out.
    """
    words = find_words(texts, NOT_SPACE)
    text, single = words.text_of(), words.ends - words.starts == 1
    new = np.ones(len(words), bool)
    new[1:] = ~(single[1:] & single[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(LETTERS[texts.data])
    word = np.cumsum(new)[np.searchsorted(words.starts, at, "right") - 1] - 1 if len(words) else at
    return LETTERS[texts.data[at]], word, text[new]


def score_words(letters: np.ndarray, word: np.ndarray, count: int, weights: np.ndarray) -> np.ndarray:
    """The summed weights of the subsequences of each of ``count`` words, as for words of length 1."""
    total, length = np.zeros(len(letters), np.float32), np.full(count, 1e-9)
    head = letters * (_SIZE * _SIZE)
    for j, k, weight in STEPS:
        size = len(letters) - k
        if size > 0:
            found = weights[head[:size] + letters[j : j + size] * _SIZE + letters[k:]]
            total[:size] += found * (weight * (word[:size] == word[k:]))
    # the squared length: so many subsequences of each weight fit into a word
    letters_in = np.bincount(word, minlength=count)
    for _, k, weight in STEPS:
        length += weight**2 * np.maximum(letters_in - k, 0)
    return np.bincount(word, total, count) / np.sqrt(np.maximum(length, SHORTEST))


def subsequences(letters: np.ndarray, word: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The subsequences in each of ``count`` words, as (word, subsequence, weight), as ``score_words`` sums them."""
    found = []
    for j, k, weight in STEPS:
        size = max(len(letters) - k, 0)
        at = np.flatnonzero(word[:size] == word[k:])
        found.append((word[at], letters[at] * _SIZE**2 + letters[at + j] * _SIZE + letters[at + k], np.full(len(at), weight, float)))
    of, sequence, weights = (np.concatenate(x) for x in zip(*found))
    letters_in = np.bincount(word, minlength=count)
    length = sum(float(weight) ** 2 * np.maximum(letters_in - k, 0) for _, k, weight in STEPS)
    return of, sequence, weights / np.sqrt(np.maximum(length, SHORTEST))[of]


def as_texts(words: list[str]) -> Texts:
    encoded = [w.encode() for w in words]
    return Texts(0, np.frombuffer(b"".join(encoded) + bytes(PAD), np.uint8), np.concatenate([[0], np.cumsum([len(w) for w in encoded])]).astype(np.int64))


def train_words(toxic: list[str], clean: list[str], cost: float = 10.0) -> np.ndarray:
    """Train the machine on labelled words; returns one weight per subsequence."""
    weights = np.zeros(_SIZE**3, np.float32)
    if not toxic or not clean:
        return weights
    count = len(toxic) + len(clean)
    letters, word, _ = letters_of(as_texts([*toxic, *clean]))
    of, sequence, value = subsequences(letters, word, count)
    # the last input is the same for all words
    used, column = np.unique(np.concatenate([sequence, np.full(count, _SIZE**3)]), return_inverse=True)
    of, value = np.concatenate([of, np.arange(count)]), np.concatenate([value, np.ones(count)])
    label = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    weight = cost * np.where(label > 0, len(clean) / len(toxic), 1.0)
    ridge = np.ones(len(used))
    ridge[-1] = 1e-6

    def outputs(machine: np.ndarray) -> np.ndarray:
        return np.bincount(of, value * machine[column], count)

    def inputs(words: np.ndarray) -> np.ndarray:
        return np.bincount(column, value * words[of], len(used))

    machine = np.zeros(len(used))
    for _ in range(50):  # Newton steps on the squared hinge loss, each solved by conjugate gradients
        active = weight * (label * outputs(machine) < 1)
        scale = ridge + np.bincount(column, value**2 * active[of], len(used))
        better, rest = machine.copy(), inputs(active * (label - outputs(machine))) - ridge * machine
        step, size = rest / scale, rest @ (rest / scale)
        for _ in range(500):
            if size < 1e-10:
                break
            bent = ridge * step + inputs(active * outputs(step))
            along = size / (step @ bent)
            better, rest = better + along * step, rest - along * bent
            before, size = size, rest @ (rest / scale)
            step = rest / scale + size / before * step
        if np.allclose(better, machine, atol=1e-5):
            break
        machine = better
    weights[used[:-1]] = machine[:-1]
    return weights


def worst_words(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(``id``, ``worst``): the highest word score of each text, 0 if it has no words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            worst = [np.zeros(0)]
            for texts in pieces(batch.column(1)):
                letters, word, text = letters_of(texts)
                highest = np.zeros(len(texts))
                np.maximum.at(highest, text, score_words(letters, word, len(text), weights))
                worst.append(highest)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(worst))], names=["id", "worst"])

    return docs.mapInArrow(score, f"id {docs.schema[0].dataType.simpleString()}, worst double")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample: int = 20_000, words: int = 3000,
    id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
) -> ToxicityModel:
    """Learn from texts labelled 1 (toxic) or 0.

    At most ``sample`` labelled rows are used, chosen by a hash of their id. Words
    found almost only in toxic texts, in more of them than chance explains, are the
    toxic examples; frequent and random words of clean texts, ``words`` of them, are the clean
    ones. Without labels of both kinds every text scores 0.
    """
    chosen = labels.select(F.col(id_column).alias("of"), F.col(label_column).cast("int").alias("toxic"))
    chosen = chosen.filter("of is not null and toxic in (0, 1)").dropDuplicates(["of"]).orderBy(F.xxhash64("of"), "of").limit(sample)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    known = texts.join(F.broadcast(chosen), F.col("id") == F.col("of")).select("id", "text", "toxic").dropDuplicates(["text"]).checkpoint()
    total = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(total) < 2:
        return ToxicityModel(np.zeros(_SIZE**3, np.float32), 1.0, -5.0)
    found = known.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]{3,}"), 0))).alias("word"))
    counts = found.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).checkpoint()
    share = total[1] / (total[0] + total[1])
    # how surprising it is that so many of a word's texts are toxic; of all the words tested, chance gives about one
    part = F.col("toxic") / F.col("all")
    surprise = F.col("toxic") * F.log(part / share) + F.when(part < 1, (F.col("all") - F.col("toxic")) * F.log((1 - part) / (1 - share))).otherwise(0.0)
    tested = counts.filter(F.col("all") >= 3)
    likely = tested.filter((part > (1 + max(share, 0.6)) / 2) & (surprise > math.log(max(tested.count(), 1))))
    # copies of a toxic text prove no more than one of them: count the words that stand before
    spoken = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]{3,}"), 0)
    follows = F.explode(F.arrays_zip(spoken.alias("said"), F.concat(F.array(F.lit("")), spoken).alias("before"))).alias("x")
    places = known.filter("toxic = 1").select(follows).select("x.*").filter("said is not null").distinct().groupBy("said").agg(F.count("*").alias("places"))
    proof = F.least("toxic", "places") * F.log(part / share)
    proven = likely.join(places, F.col("word") == F.col("said")).filter(proof > math.log(max(tested.count(), 1)))
    toxic = [r["word"] for r in proven.orderBy(surprise.desc(), "word").collect()]
    clean = counts.filter("toxic < all")
    frequent = clean.orderBy(F.desc("all"), "word").limit(words // 2).collect()
    others = clean.orderBy(F.xxhash64("word"), "word").limit(words // 2).collect()
    clean_words = list(dict.fromkeys(r["word"] for pair in zip(frequent, others) for r in pair))
    # train again with the clean words that look most like insults
    for _ in range(HARD_ROUNDS):
        weights = train_words(toxic, clean_words)
        near = worst_words(clean.select("word", F.col("word").alias("text")), weights).orderBy(F.desc("worst"), "id").limit(words // 2)
        clean_words = list(dict.fromkeys([*clean_words, *(r["id"] for r in near.collect())]))
    weights = train_words(toxic, clean_words)
    scored = worst_words(known.select("id", "text"), weights).join(F.broadcast(chosen), F.col("id") == F.col("of"))
    rows = np.array(scored.select("worst", "toxic").collect(), float)
    return ToxicityModel(weights, *fit_probability(rows[:, 0], rows[:, 1]))


def fit_probability(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from scores to labels."""
    middle, spread = scores.mean(), max(float(scores.std()), 1e-9)
    inputs = np.stack([(scores - middle) / spread, np.ones(len(scores))], axis=1)

    def loss(curve: np.ndarray) -> float:
        return float(np.logaddexp(0, -(2 * labels - 1) * (inputs @ curve)).sum() + 0.05 * curve @ curve)

    curve = np.zeros(2)
    for _ in range(100):  # Newton steps, halved while they overshoot
        chance = 1 / (1 + np.exp(-(inputs @ curve)))
        slope = inputs.T @ (labels - chance) - 0.1 * curve
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        while loss(curve + step) > loss(curve) and np.abs(step).max() > 1e-9:
            step = step / 2
        curve = curve + step
        if np.abs(step).max() < 1e-6:
            break
    rise = max(float(curve[0]), 0.0) / spread
    return rise, float(curve[1] - rise * middle)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(``doc_id``, ``score``) for every row of ``docs``: the probability from 0 to 1
    that the text is toxic. Null and empty texts score like texts of harmless words."""
    worst = worst_words(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), model.weights)
    return worst.select(F.col("id").alias("doc_id"), (1 / (1 + F.exp(-(F.col("worst") * model.slope + model.offset)))).alias("score"))
