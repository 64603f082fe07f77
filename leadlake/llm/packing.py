"""Pack documents into training sequences whose lengths are powers of two.

A document of n tokens is cut like n is written in binary: as many full sequences as fit, then one piece for
every set bit of the rest. Each piece is a sequence of its own, so no sequence crosses documents and none
needs padding. Pieces are kept in buckets of one length, from which a trainer draws its batches.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.words import groups
from leadlake.session import work_dir

# How the vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = 0


def pack(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
         length: int = 1024) -> DataFrame:
    """The pieces of every document: one row each, at most ``length`` (a power of two) tokens long.

    Columns: the id, ``start`` (tokens of the document before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit token ids), ``doc_tokens``, ``sequence_id`` and ``offset`` (always 0: the piece is the
    sequence). The token 0 ends every document; a null or empty text is that token alone. ``sequence_id`` is
    unique, not gapless. Rows with a null or repeated id are packed like all others, other columns ignored.
    """
    if length < 1 or length & (length - 1):
        raise ValueError("length must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    pieces = rows.mapInArrow(lambda batches: _piece_batches(batches, vocabulary.value, length),
                             f"id {id_type}, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}
                              ).withColumnRenamed("id", id_col)


def bucketed(pieces: DataFrame, path: str | None = None) -> DataFrame:
    """The pieces, written as Parquet with one folder for each length and read from there.

    Reading one length touches only its folder. Without ``path`` they go to the session's shared folder.
    """
    path = path or work_dir(pieces.sparkSession, "buckets")
    pieces.write.partitionBy("length").parquet(path)
    return pieces.sparkSession.read.schema(pieces.schema).parquet(path).select(pieces.columns)


def encoding(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizer file.

    Such files name each byte by a printable character: the byte's own where it has one, else the next free
    character from 256 on.
    """
    content = json.loads(vocabulary)
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(own)]
    byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {x["content"]: x["id"] for x in content["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Token ids of texts.

    The fast encoder gives up on very long runs of one kind of character, such as a million blanks; such a text
    takes its ids from the slower library that the vocabulary was made for.
    """

    def __init__(self, vocabulary: str):
        self._vocabulary, self._fast, self._sure = vocabulary, encoding(vocabulary), None
        self._special = sorted(self._fast.special_tokens_set)

    def __call__(self, text: str) -> list[int]:
        try:
            if any(s in text for s in self._special):
                return self._fast.encode(text, allowed_special="all")
            return self._fast.encode_ordinary(text)
        except ValueError:
            pass
        except BaseException as problem:  # without special tokens, what the encoder raises is no Exception
            if type(problem).__name__ != "PanicException":
                raise
        self._sure = self._sure or tokenizers.Tokenizer.from_str(self._vocabulary)
        return self._sure.encode(text, add_special_tokens=False).ids


def _piece_batches(batches: Iterator[pa.RecordBatch], vocabulary: str, length: int) -> Iterator[pa.RecordBatch]:
    encode = Encoder(vocabulary)
    for batch in batches:
        ids = batch.column("id")
        for first in range(0, len(batch), 256):
            encoded = []
            for text in batch.column("text").slice(first, 256).to_pylist():
                encoded.append(np.array([*encode(text), END_OF_TEXT], dtype="<u4"))
            total = np.array([len(x) for x in encoded])
            doc, start, size = cut(total, length)
            data = np.concatenate(encoded)
            begin = (np.cumsum(total) - total)[doc] + start
            # Pieces follow each other without gaps, so they share the tokens' buffer.
            offsets = np.append(begin, total.sum()).astype(np.int32) * 4
            pieces = pa.BinaryArray.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            yield pa.record_batch([ids.take(pa.array(first + doc)), pa.array(start), pa.array(size), pieces,
                                   pa.array(total[doc])], names=["id", "start", "length", "ids", "doc_tokens"])


def cut(total: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces of documents with ``total`` tokens: document, start and length of each, in order."""
    bits = length.bit_length() - 1
    full = total // length
    rest = ((total[:, None] >> np.arange(bits - 1, -1, -1)) & 1).astype(bool)
    count = full + rest.sum(axis=1)
    doc = np.repeat(np.arange(len(total)), count)
    size = np.full(len(doc), length, dtype=np.int64)
    place = groups(np.cumsum(count) - rest.sum(axis=1), rest.sum(axis=1))
    size[place] = np.broadcast_to(1 << np.arange(bits - 1, -1, -1), rest.shape)[rest]
    ends = np.cumsum(size)
    return doc, ends - size - (np.cumsum(total) - total)[doc], size
