"""Numbers that describe how a text is written, for quality rules."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsage.llm.textbatch import NOT_SPACE, Texts, find_words, hash_spans, hash_windows, mix, pieces, windows_within

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
_LINE = np.ones(256, bool)
_LINE[0x0A] = False
_LEADS = np.ones(256, bool)
_LEADS[0x80:0xC0] = False
_CLOSING = np.zeros(256, bool)
_CLOSING[list(b".!?")] = True
_DIGITS = np.zeros(256, bool)
_DIGITS[0x30:0x3A] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_sentence_ends", "n_digits", "n_distinct_words"]


def _within(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Make equal hashes of different texts differ."""
    return hashes ^ mix(text.astype(np.uint64) + np.uint64(1))


def count_signals(texts: Texts, window: int) -> list[np.ndarray]:
    """The numbers in ``COUNTS``, one array each with a value per text."""
    data, count = texts.data, len(texts)
    words = find_words(texts, NOT_SPACE)
    text = words.text_of()

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[texts.bounds[1:]] - total[texts.bounds[:-1]]

    hashes = hash_spans(data, words.starts, words.ends)
    distinct = np.bincount(text[np.unique(_within(text, hashes), return_index=True)[1]], minlength=count)

    lines = find_words(texts, _LINE)
    word_starts = np.zeros(len(data) + 1, np.int64)
    word_starts[words.starts + 1] = 1
    seen = np.cumsum(word_starts)
    filled = seen[lines.ends] > seen[lines.starts]
    of = lines.text_of()[filled]
    line_hashes = _within(of, hash_spans(data, lines.starts[filled], lines.ends[filled]))
    n_lines = np.bincount(of, minlength=count)
    first_lines = np.bincount(of[np.unique(line_hashes, return_index=True)[1]], minlength=count)

    valid = np.flatnonzero(windows_within(words, window))
    keys = _within(text[valid], hash_windows(hashes, window)[valid])
    _, which, often = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = valid[often[which] > 1]
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + window, -1)
    n_repeat = np.bincount(text[np.cumsum(cover[:-1]) > 0], minlength=count)

    closing = np.bincount(text[_CLOSING[data[words.ends - 1]]], minlength=count)
    return [
        np.diff(words.bounds), per_text((NOT_SPACE & _LEADS)[data]), per_text(SYMBOLS[data]),
        n_lines - first_lines, n_repeat, n_lines, closing, per_text(_DIGITS[data]), distinct,
    ]


def measure_texts(docs: DataFrame, window: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and, for the whole text,

    * ``n_words`` runs without ASCII white space, ``word_chars`` characters in
      them, ``n_distinct_words``, ``n_sentence_ends`` words that end a sentence,
    * ``n_symbols`` characters of ``#*$%&|<>`` and ``n_digits``,
    * ``n_lines`` lines with a word and ``n_dup_lines`` of them equal to an earlier one,
    * ``n_repeat_words`` words in a run of ``window`` words that occurs twice or more.

    A null or empty text has 0 of everything; rows with a null id and repeated
    rows are measured like any other.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [count_signals(texts, window) for texts in pieces(batch.column(1))]
            columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts)] or [np.zeros(0, np.int64)] * len(COUNTS)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=["doc_id", *COUNTS])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(measure, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))
