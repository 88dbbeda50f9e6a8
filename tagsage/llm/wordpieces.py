"""Count the word pieces of texts without building the pieces.

A word is split greedily: the longest vocabulary entry that starts the word,
then the longest that starts the rest, and so on. All entries are joined into
one trie. Where no longer entry fits, a failure link leads to the node of what
is left after the finished pieces are taken off, and the node knows how many
pieces that is. A word is so counted in one pass over its bytes, in time linear
in its length.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsage.llm.textbatch import NOT_SPACE, find_words, hash_spans, pieces

#: Distinct words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


def byte_alphabet() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte.

    Bytes that print in Latin-1 stand for themselves; the others take the
    characters from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(tokenizer_file: str) -> list[bytes]:
    """The entries of a byte-level vocabulary file; those that start a word begin with a space."""
    with open(tokenizer_file, encoding="utf-8") as f:
        entries = json.load(f)["model"]["vocab"]
    alphabet = byte_alphabet()
    return [bytes(alphabet[c] for c in entry) for entry in entries]


class PieceCounter:
    """The automaton. Every single byte counts as an entry, so any word can be split."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self.next: list[dict[int, int]] = [{}]
        entry = [False]
        for word in {*vocabulary, *(bytes([b]) for b in range(256))}:
            node = 0
            for byte in word:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                    entry.append(False)
                node = self.next[node][byte]
            entry[node] = node != 0
        self.fail, self.popped = [0] * len(self.next), [0] * len(self.next)
        queue = [(0, byte, child) for byte, child in self.next[0].items()]
        for parent, byte, node in queue:
            if entry[node]:
                self.popped[node] = 1
            else:
                at, pieces_off = self.fail[parent], self.popped[parent]
                while byte not in self.next[at]:
                    pieces_off += self.popped[at]
                    at = self.fail[at]
                self.fail[node], self.popped[node] = self.next[at][byte], pieces_off
            queue.extend((node, b, child) for b, child in self.next[node].items())

    def count(self, word: bytes) -> int:
        """The number of pieces of ``word``."""
        follow, fail, popped = self.next, self.fail, self.popped
        node = total = 0
        for byte in word:
            while byte not in follow[node]:
                total += popped[node]
                node = fail[node]
            node = follow[node][byte]
        while node:
            total += popped[node]
            node = fail[node]
        return total


def count_pieces(
    docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words`` (runs without ASCII
    white space) and ``n_pieces``, the word pieces of all its words.

    A null or empty text has none of either. Rows with a null id and repeated
    rows are counted like any other; columns other than the two named are ignored.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(read_vocabulary(tokenizer_file))
        known: dict[int, int] = {}
        for batch in batches:
            n_words, n_pieces = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for texts in pieces(batch.column(1)):
                words = find_words(texts, NOT_SPACE)
                hashes, first, which = np.unique(
                    hash_spans(texts.data, words.starts, words.ends), return_index=True, return_inverse=True
                )
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                raw, counts = texts.data.tobytes(), []
                for h, a, b in zip(hashes.tolist(), words.starts[first].tolist(), words.ends[first].tolist()):
                    n = known.get(h)
                    if n is None:
                        n = known[h] = counter.count(b" " + raw[a:b])
                    counts.append(n)
                total = np.concatenate([[0], np.cumsum(np.array(counts, np.int64)[which])]).astype(np.int64)
                n_words.append(np.diff(words.bounds))
                n_pieces.append(np.diff(total[words.bounds]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_pieces))],
                names=["doc_id", "n_words", "n_pieces"],
            )

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(count, f"doc_id {kind}, n_words long, n_pieces long")
