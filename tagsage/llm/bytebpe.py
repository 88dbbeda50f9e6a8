"""Token ids of texts by a byte-level byte-pair tokenizer file."""

from __future__ import annotations

import json

import numpy as np

from tagsage.llm.wordpieces import byte_alphabet

#: How the tokenizer splits a text before merging; possessive, so long runs need no way back.
SPLIT = r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s++"""


class ByteTokens:
    """Gives the ids that the tokenizers library gives for the file, special tokens
    written in a text included, in a fifth of its time. ``end_id`` closes each text.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        ids = spec["model"]["vocab"]
        merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
            raise ValueError(f"{tokenizer_file} is not a byte-level tokenizer with ids in the order of its merges")
        byte = byte_alphabet()
        self.encoding = tiktoken.Encoding(
            "file", pat_str=SPLIT, mergeable_ranks={bytes(byte[c] for c in token): n for token, n in ids.items()},
            special_tokens={t["content"]: t["id"] for t in spec["added_tokens"]},
        )
        self.end_id = end_id

    def __call__(self, text: str | None) -> np.ndarray:
        return np.append(self.encoding.encode_to_numpy(text or "", allowed_special="all"), self.end_id).astype("<u4")
