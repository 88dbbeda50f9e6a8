"""Pack tokenised documents into training sequences that never mix documents.

The token count of a document is written as a sum of powers of two, and the
document is cut into pieces of those lengths, longest first; what exceeds the
sequence length is cut off in full sequences before that. Every piece is a
sequence of its own, so no attention mask is needed and nothing is padded.
Batches are drawn from one length at a time; ``write_buckets`` lays the pieces
out for that, one folder per length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsage.llm.textbatch import pieces
from tagsage.llm.wordbpe import WordTokens

#: Texts tokenised together: rare words recur more often in a longer run.
PIECE_BYTES = 4 << 20


def binary_lengths(count: int, longest: int) -> list[int]:
    """``count`` as full lengths of ``longest`` and then falling powers of two."""
    rest = count % longest
    return [longest] * (count // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


PIECES = pa.schema([
    ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


def pack_documents(
    docs: DataFrame, tokenizer_file: str, sequence_length: int = 2048, end_id: int = 1,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per piece: ``start`` and ``length`` in its document's tokens,
    the token ids as little-endian unsigned 32-bit integers, the document's
    token count, the sequence it fills and its ``offset`` there (always 0).

    ``sequence_length`` must be a power of two. Every row of ``docs`` is packed,
    repeated rows and rows with a null id too. A null or empty text has one
    token, the closing one. Columns other than the two named are ignored.
    """
    if sequence_length < 1 or sequence_length & (sequence_length - 1):
        raise ValueError("sequence_length must be a power of two")
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = "doc_id " + source.schema["doc_id"].dataType.simpleString() + (
        ", start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokens = WordTokens(tokenizer_file, end_id)
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            for texts in pieces(batch.column(1), PIECE_BYTES):
                ids, bounds = tokens(texts)
                counts = np.diff(bounds)
                cuts = [binary_lengths(n, sequence_length) for n in counts.tolist()]
                doc = np.repeat(np.arange(len(texts)), [len(c) for c in cuts])
                length = np.array([n for c in cuts for n in c], np.int64)
                ends = np.cumsum(length)
                raw = ids.astype("<u4", copy=False)
                data = pa.Array.from_buffers(
                    pa.binary(), len(length),
                    [None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32)), pa.py_buffer(raw)],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(doc + texts.first)),
                        pa.array(ends - length - bounds[doc]), pa.array(length), data,
                        pa.array(counts[doc]), pa.array(np.arange(len(length)) + sequence),
                        pa.array(np.zeros(len(length), np.int64)),
                    ],
                    names=["doc_id", *PIECES.names],
                )
                sequence += len(length)

    return source.mapInArrow(pack, schema)


def token_ids(ids: Column) -> Column:
    """The packed binary ids as an array of integers."""
    digits = F.hex(ids)
    return F.transform(
        F.sequence(F.lit(0), (F.octet_length(ids) / 4 - 1).cast("int")),
        lambda i: F.conv(
            F.concat(*(F.substring(digits, (i * 8 + 7 - 2 * b).cast("int"), F.lit(2)) for b in range(4))), 16, 10
        ).cast("long"),
    )


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write the pieces under ``path``, one folder per length."""
    packed.write.partitionBy("length").parquet(path)
