"""Token ids of texts by a byte-pair tokenizer that treats words one by one.

The tokenizers library defines the ids. Corpora hold millions of rare words,
which it takes several microseconds each, so ordinary words (ASCII without
apostrophes or bars and the letters of Latin-1) go through the same merges here for
many words at a time. All other words are given to the library.
"""

from __future__ import annotations

import json

import numpy as np

from tagsage.llm.textbatch import LOWER, NOT_SPACE, Texts, find_words, hash_spans, mix
from tagsage.llm.wordpieces import byte_alphabet

_END = "</w>"
_LATIN = 0xC3  # first byte of the letters from U+00C0 to U+00FF
_LETTER, _DIGIT, _OTHER = 1, 2, 3
_CLASS = np.full(256, _OTHER, np.uint8)
_CLASS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = _LETTER
_CLASS[0x30:0x3A] = _DIGIT
_PLAIN = np.zeros(256, bool)
_PLAIN[0x21:0x7F] = True
_PLAIN[[ord("'"), ord("|")]] = False  # special tokens are written <|...|>
_NO_MERGE = np.int64(1) << 31


class PairRanks:
    """The place of each key in a list, looked up by hashing for many keys at once.

    Keys that meet in the first table are kept in the second one.
    """

    def __init__(self, keys: np.ndarray):
        self.shift = np.uint64(64 - max(12, int(len(keys)).bit_length() + 4))
        entries = keys << 20 | np.arange(len(keys))
        for seed in range(1, 1000):
            self.factors = mix(np.array([2 * seed, 2 * seed + 1], np.uint64)) | np.uint64(1)
            self.tables = np.full((2, 1 << (64 - int(self.shift))), -1, np.int64)
            self.tables[0][self._slots(keys, 0)] = entries
            rest = self.tables[0][self._slots(keys, 0)] != entries
            slots = self._slots(keys[rest], 1)
            if len(np.unique(slots)) == len(slots):
                self.tables[1][slots] = entries[rest]
                return
        raise ValueError("repeated keys")

    def _slots(self, keys: np.ndarray, table: int) -> np.ndarray:
        return ((keys.astype(np.uint64) * self.factors[table]) >> self.shift).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place, or ``_NO_MERGE`` for unknown keys."""
        found = self.tables[0][self._slots(keys, 0)]
        missed = np.flatnonzero(found >> 20 != keys)
        found[missed] = self.tables[1][self._slots(keys[missed], 1)]
        return np.where(found >> 20 == keys, found & 0xFFFFF, _NO_MERGE)


class WordTokens:
    """Tokenises texts with a tokenizer file whose entries end words with ``</w>``,
    lower-case all text and never join across white space. Special tokens
    written in a text have their own ids, as the library gives them. ``end_id`` closes each text.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.end_id = end_id
        with open(tokenizer_file, encoding="utf-8") as f:
            model = json.load(f)["model"]
        ids, self.size = model["vocab"], len(model["vocab"]) + 1
        self.inner, self.last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for character, byte in byte_alphabet().items():
            self.inner[byte], self.last[byte] = ids[character], ids[character + _END]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = PairRanks(np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64))
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids begin and end."""
        words = find_words(texts, NOT_SPACE)
        _, first, which = np.unique(
            hash_spans(texts.data, words.starts, words.ends), return_index=True, return_inverse=True
        )
        flat, heads, sizes = self._distinct(texts.data, words.starts[first], words.ends[first])
        # the closing id stands behind the last word of each text
        flat = np.append(flat, self.end_id)
        heads, sizes = np.append(heads, len(flat) - 1), np.append(sizes, 1)
        which = np.insert(which, words.bounds[1:], len(heads) - 1)
        count = sizes[which]
        ends = np.cumsum(count)
        ids = flat[np.repeat(heads[which] - ends + count, count) + np.arange(ends[-1])]
        closing = words.bounds[1:] + np.arange(len(texts))
        return ids.astype("<u4"), np.concatenate([[0], ends[closing]])

    def _distinct(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """The ids of some words, with the place and number of each word's ids."""
        lower = LOWER[data]
        after = np.zeros(len(data), bool)
        after[1:] = data[:-1] == _LATIN
        lower[after & (data >= 0x80) & (data < 0x9F)] += 0x20
        letter = after & (data >= 0x80) & (data < 0xC0) & (data != 0x97) & (data != 0xB7)
        plain = _PLAIN[data] | letter
        plain[:-1] |= (data[:-1] == _LATIN) & letter[1:]
        odd = np.concatenate([[0], np.cumsum(~plain)])
        easy = odd[ends] == odd[starts]

        raw = data.tobytes()
        hard = np.flatnonzero(~easy)
        spelled = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[hard].tolist(), ends[hard].tolist())]
        listed = [e.ids for e in self.tokenizer.encode_batch_fast(spelled, add_special_tokens=False)]
        easy = np.flatnonzero(easy)
        ids, word = self._merge(lower, starts[easy], ends[easy])
        sizes = np.zeros(len(starts), np.int64)
        sizes[easy] = np.bincount(word, minlength=len(easy))
        sizes[hard] = [len(x) for x in listed]
        order = np.concatenate([easy, hard])
        heads = np.zeros(len(starts), np.int64)
        heads[order] = np.cumsum(sizes[order]) - sizes[order]
        return np.concatenate([ids, np.array([i for x in listed for i in x], np.int64)]), heads, sizes

    def _merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ordinary words in a row, and the word number of each id."""
        lengths = ends - starts
        word = np.repeat(np.arange(len(starts)), lengths)
        byte = data[np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(len(word))]
        if not len(word):
            return np.zeros(0, np.int64), word
        # parts: runs of letters, single digits, runs of anything else
        kind = _CLASS[byte]
        new = np.ones(len(word) + 1, bool)
        new[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT) | (word[1:] != word[:-1])
        part, new = np.cumsum(new[:-1]) - 1, new[1:]
        word_of_part = word[new]
        symbol = np.where(new, self.last[byte], self.inner[byte])
        rank = np.where(new, _NO_MERGE, self.ranks(symbol * self.size + np.roll(symbol, -1)))
        done = []
        while len(symbol):
            heads = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            best = np.minimum.reduceat((rank << 31) | np.arange(len(rank)), heads)
            at, best = best & (_NO_MERGE - 1), best >> 31
            open_parts = best < _NO_MERGE
            at, best = at[open_parts], best[open_parts]
            # join each part's best pair; its left symbol takes the place of both
            symbol[at] = self.merged[best]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            is_open = np.repeat(open_parts, np.diff(np.append(heads, len(symbol))))
            done.append((part[~is_open], symbol[~is_open]))
            keep &= is_open
            moved = np.cumsum(keep) - 1
            part, symbol, rank, at = part[keep], symbol[keep], rank[keep], moved[at]
            changed = np.concatenate([at, at[at > 0] - 1])
            right = np.minimum(changed + 1, len(symbol) - 1)
            inside = (right > changed) & (part[right] == part[changed]) if len(symbol) else changed > 0
            rank[changed] = np.where(inside, self.ranks(symbol[changed] * self.size + symbol[right]), _NO_MERGE)
        parts = np.concatenate([p for p, _ in done])
        order = np.argsort(parts, kind="stable")
        return np.concatenate([s for _, s in done])[order], word_of_part[parts[order]]
