"""Packing of tokenized documents by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are powers of two: as many
of the longest allowed length as fit, then one for each binary digit of the rest.
Pieces of one length form a bucket, so a batch drawn from a bucket needs no
padding and no sequence ever holds text of two documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.texthash import Bytes, chunks
from claimlens.llm.words import Lists, SeenWords, byte_level_coder, word_starts

MAX_LENGTH = 1024
#: Distinct words whose ids a Python worker remembers before it starts afresh, which bounds its memory.
CACHED_WORDS = 2_000_000
#: Characters encoded at once; each turn copies the words remembered.
ENCODED_TOGETHER = 2_000_000


class WordCachingEncoder:
    """Gives the ids that the tokenizers library gives, encoding each distinct word once.

    Texts that hold the string of a special token are left to that library, which
    puts the special id in its place.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.coder = byte_level_coder(path)
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    def clear(self) -> None:
        self.seen, self.ids = SeenWords(), Lists(np.uint32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.seen) > CACHED_WORDS:
            self.clear()
        text = Bytes([t.encode("utf-8", "replace") for t in texts])
        begin = word_starts(text)
        end = np.append(begin[1:], len(text.data))[: len(begin)]
        numbers, new = self.seen.look_up(text.hashes(begin, end))
        if len(new):
            edge = np.isin(begin, text.starts)
            alone = edge | np.append(edge[1:], True)
            self.ids.append(*self.coder.ids_of(text.raw, begin[new], end[new], alone[new]))
        ids, starts = self.ids.take(numbers)
        parts = np.split(ids, starts[np.searchsorted(begin, text.starts[1:-1])])
        for i, t in enumerate(texts):
            if any(token in t for token in self.special):
                parts[i] = np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, np.uint32)
        return parts


def piece_lengths(n: int, longest: int = MAX_LENGTH) -> list[int]:
    """Powers of two that add up to ``n``, longest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << bit for bit in range(longest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, longest: int = MAX_LENGTH, end_id: int = 0) -> DataFrame:
    """Cut each document's tokens into sequences whose lengths are powers of two.

    ``docs`` has columns doc_id and text; others are ignored. A document is the
    ids of its text, then ``end_id``; null and empty texts are that id alone.
    Repeated rows are packed once each. One row per piece: doc_id, start (ids of
    the document before it), length (also its bucket), ids (little-endian unsigned
    32-bit), doc_tokens, sequence_id and offset. A piece fills its sequence, so
    offset is 0. ``longest`` must be a power of two. ``tokenizer_path`` is a file
    of the tokenizers library that every executor can read.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordCachingEncoder(tokenizer_path)
        for batch in batches:
            for first, last in chunks(batch["text"].tolist(), ENCODED_TOGETHER):
                part = batch.iloc[first:last]
                rows = []
                for doc_id, ids in zip(part["doc_id"], encoder.encode(part["text"].tolist()), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    start = 0
                    for length in piece_lengths(len(ids), longest):
                        rows.append((doc_id, start, length, ids[start : start + length].tobytes(), len(ids)))
                        start += length
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"]).astype({"doc_id": "Int64"})

    pieces = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, "doc_id long, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet, one folder for each length."""
    pieces.write.partitionBy("length").parquet(path)
