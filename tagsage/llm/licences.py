"""Find licence notices in texts with a suffix automaton of the licence wording.

The automaton accepts every run of words of every licence template. A text is
streamed through it once, which tells at each word how long a run of template
words ends there and where in the templates it stands. Long runs that follow
each other in one template, in order and close together, are chained into a
span; the share of the template's words that a span covers is its score. Where
spans of several templates overlap, the one that fits best counts, and a span
must hold the words that tell its licence from similar ones. Fixed phrases are
read off the same pass.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsage.llm.licence_texts import PHRASES, TEMPLATES
from tagsage.llm.textbatch import ALPHANUMERIC, LOWER, PAD, Texts, find_words, hash_spans, pieces


def words_of(text: str) -> np.ndarray:
    """The hashes of a text's words: letters and digits, A-Z in lower case."""
    raw = LOWER[np.frombuffer(text.encode() + bytes(PAD), np.uint8)]
    words = find_words(Texts(0, raw, np.array([0, len(raw) - PAD])), ALPHANUMERIC)
    return hash_spans(raw, words.starts, words.ends)


def places_of(run: np.ndarray, text: np.ndarray) -> list[tuple[int, int]]:
    """Where ``run`` stands in ``text``: first word and the one behind the last."""
    return [(i, i + len(run)) for i in range(len(text) - len(run) + 1) if (text[i : i + len(run)] == run).all()]


class LicenceAutomaton:
    """Generalised suffix automaton over the word numbers of all templates and phrases.

    ``shortest`` is the fewest words that a run needs to count as a match.
    """

    def __init__(self, templates: Sequence[tuple[str, ...]], phrases: Sequence[tuple[str, str]], shortest: int):
        texts = [words_of(t[1]) for t in [*templates, *phrases]]
        self.vocabulary = np.unique(np.concatenate(texts))
        numbered = [np.searchsorted(self.vocabulary, t).tolist() for t in texts]
        self.sizes = [len(t) for t in numbered[: len(templates)]]
        #: Per template, the places of each run of words that it can't do without.
        self.needed = [[places_of(words_of(run), text) for run in t[2:]] for t, text in zip(templates, texts)]
        self.shortest = shortest
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[set[tuple[int, int]]] = [set()]  # (template, words up to the run's end)
        for number, text in enumerate(numbered):
            state = 0
            for place, word in enumerate(text):
                state = self._extend(state, word, ends)
                if number < len(templates):
                    ends[state].add((number, place + 1))
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(by_length):
            ends[self.link[state]] |= ends[state]
        self.ends = [sorted(e) for e in ends]
        #: Phrases that end a state's longest run: (phrase, its length).
        self.phrases: list[list[tuple[int, int]]] = [[] for _ in self.next]
        for number, text in enumerate(numbered[len(templates) :]):
            state = 0
            for word in text:
                state = self.next[state][word]
            self.phrases[state].append((number, len(text)))
        for state in by_length:
            self.phrases[state] += self.phrases[self.link[state]]

    def _extend(self, last: int, word: int, ends: list) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known, ends)
        state = self._add(self.length[last] + 1, {}, ends)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last == -1:
            self.link[state] = 0
        else:
            known = self.next[last][word]
            fits = self.length[known] == self.length[last] + 1
            self.link[state] = known if fits else self._split(last, word, known, ends)
        return state

    def _split(self, last: int, word: int, known: int, ends: list) -> int:
        """Give the shorter runs of state ``known`` a state of their own."""
        state = self._add(self.length[last] + 1, dict(self.next[known]), ends)
        self.link[state], self.link[known] = self.link[known], state
        while last != -1 and self.next[last].get(word) == known:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def _add(self, length: int, follow: dict[int, int], ends: list) -> int:
        self.next.append(follow)
        self.link.append(-1)
        self.length.append(length)
        ends.append(set())
        return len(self.next) - 1

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """The word number of each hash, -1 for words of no template."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)

    def read(self, words: Sequence[int], first: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Stream a run of known words that starts at word ``first`` of its text.

        Returns the phrases found as (start, phrase) and the longest matches as
        (start, length, state).
        """
        found, matches = [], []
        state = length = 0
        for place, word in enumerate(words, first + 1):
            before = state, length
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if length <= before[1] and before[1] >= self.shortest:
                matches.append((place - 1 - before[1], before[1], before[0]))
            found += [(place - n, phrase) for phrase, n in self.phrases[state] if n <= length]
        if length >= self.shortest:
            matches.append((first + len(words) - length, length, state))
        return found, matches


@dataclass
class Chain:
    """Matches in the text from ``start`` to ``end`` and the ``runs`` of a template that they match."""

    start: int
    end: int
    runs: list[tuple[int, int]]
    covered: int

    def holds(self, needed: list[list[tuple[int, int]]]) -> bool:
        return all(any(a <= first and last <= b for a, b in self.runs for first, last in places) for places in needed)


def chain_matches(
    matches: list[tuple[int, int, int]], automaton: LicenceAutomaton, gap: int, least_cover: float,
) -> list[tuple[int, int, int, float]]:
    """Chain matches into spans (template, start, end, share of the template covered).

    A match joins a chain of its template if it stands behind the chain's last
    match in both text and template, at most ``gap`` words further on. Chains out
    of reach are closed, so the work per match is bounded. Of overlapping spans
    the one with the greatest share counts, then the longest.
    """
    open_chains: dict[int, list[Chain]] = {}
    closed: list[tuple[int, Chain]] = []

    def close(template: int, chains: list[Chain]) -> None:
        closed.extend(
            (template, c) for c in chains if c.covered >= least_cover * automaton.sizes[template] and c.holds(automaton.needed[template])
        )

    for start, length, state in sorted(matches):
        for template, place in automaton.ends[state]:
            chains = open_chains.get(template, [])
            close(template, [c for c in chains if start - c.end > gap])
            chains = open_chains[template] = [c for c in chains if start - c.end <= gap]
            near = [c for c in chains if start >= c.end and 0 <= place - length - c.runs[-1][1] <= gap]
            if near:
                best = max(near, key=lambda c: c.covered)
                best.end, best.covered = start + length, best.covered + length
                best.runs.append((place - length, place))
            else:
                chains.append(Chain(start, start + length, [(place - length, place)], length))
    for template, chains in open_chains.items():
        close(template, chains)
    spans = [(t, c.start, c.end, c.covered / automaton.sizes[t]) for t, c in closed]
    return sorted(best_spans(spans), key=lambda s: s[1])


def best_spans(spans: list[tuple[int, int, int, float]]) -> list[tuple[int, int, int, float]]:
    """The spans that no better one overlaps."""
    kept: list[tuple[int, int, int, float]] = []
    starts: list[int] = []
    for span in sorted(spans, key=lambda s: (-s[3], s[1] - s[2], s[1], s[0])):
        at = bisect_left(starts, span[2])  # kept spans are apart, so only the last to begin before the end can overlap
        if at == 0 or kept[at - 1][2] <= span[1]:
            starts.insert(at, span[1])
            kept.insert(at, span)
    return kept


PHRASE_PLACES = "array<struct<label: string, start: long>>"
SPANS = "array<struct<label: string, start: long, end: long, covered: double>>"


def find_licences(
    docs: DataFrame, templates: Sequence[tuple[str, ...]] = TEMPLATES, phrases: Sequence[tuple[str, str]] = PHRASES,
    shortest: int = 4, gap: int = 12, least_cover: float = 0.6, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, the ``phrases`` found
    (label and first word) and the template ``spans`` that cover at least
    ``least_cover`` of a template (label, first word, word behind the last,
    share covered). Words are runs of letters and digits, counted from 0.

    A null or empty text has no words and no finds. Rows with a null id and
    repeated rows are scanned like any other. Long texts are read whole, in time
    that grows with their length.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kinds = [
        pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())])),
        pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())])),
    ]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LicenceAutomaton(templates, phrases, shortest)
        fewest = min([shortest, *(len(words_of(p)) for _, p in phrases)])
        for batch in batches:
            n_words, places, spans = [np.zeros(0, np.int64)], [[] for _ in range(len(batch))], [[] for _ in range(len(batch))]
            for texts in pieces(batch.column(1)):
                texts.data = LOWER[texts.data]
                words = find_words(texts, ALPHANUMERIC)
                n_words.append(np.diff(words.bounds))
                matches: dict[int, list] = {}
                for text, first, run in known_runs(automaton.number(hash_spans(texts.data, words.starts, words.ends)), words, fewest):
                    found, longest = automaton.read(run, first)
                    places[texts.first + text] += [{"label": phrases[p][0], "start": start} for start, p in found]
                    if longest:
                        matches.setdefault(text, []).extend(longest)
                for text, longest in matches.items():
                    spans[texts.first + text] = [
                        {"label": templates[t][0], "start": a, "end": b, "covered": c}
                        for t, a, b, c in chain_matches(longest, automaton, gap, least_cover)
                    ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(n_words)), pa.array(places, kinds[0]), pa.array(spans, kinds[1])],
                names=["doc_id", "n_words", "phrases", "spans"],
            )

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(scan, f"doc_id {kind}, n_words long, phrases {PHRASE_PLACES}, spans {SPANS}")


def known_runs(numbers: np.ndarray, words, fewest: int) -> Iterator[tuple[int, int, list[int]]]:
    """Runs of at least ``fewest`` template words in one text: text, first word there, word numbers."""
    inside = np.concatenate([[False], numbers >= 0, [False]])
    text = words.text_of()
    breaks = np.flatnonzero(text[1:] != text[:-1]) + 1
    edges = np.union1d(np.flatnonzero(inside[1:] != inside[:-1]), breaks)
    for a, b in zip(edges[:-1], edges[1:]):
        if b - a >= fewest and numbers[a] >= 0:
            yield int(text[a]), int(a - words.bounds[text[a]]), numbers[a:b].tolist()
