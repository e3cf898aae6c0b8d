"""Alignment of the tokens that two tokenizers make of the same texts.

Where tokens of both end at the same byte, a text falls into groups. Most groups are
one token of each, with the same bytes: an array gives for each id of the first
tokenizer the id of the second with these bytes, so these groups are counted in a
vector as long as the vocabulary. Only pairs from other groups are shuffled to be
counted. As both tokenizers begin anew with each word, each distinct word is aligned
once per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import stored
from claimlens.llm.texthash import Bytes, chunks
from claimlens.llm.words import Lists, SeenWords, WordCoder, byte_level_coder, piece_coder, word_starts

#: Distinct words that a task remembers before it starts afresh, which bounds its memory.
REMEMBERED = 500_000
#: Characters aligned at once.
ALIGNED_TOGETHER = 2_000_000
#: How a pair of ids is written as one number.
SHIFT, LOW = np.uint64(32), np.uint64(0xFFFFFFFF)


def same_bytes(first: WordCoder, second: WordCoder) -> np.ndarray:
    """For each id of the first tokenizer the id of the second with the same bytes, or -1."""
    ids = {token: i for i, token in reversed(list(enumerate(second.tokens))) if token}
    return np.array([ids.get(token, -1) for token in first.tokens], np.int64)


class WordAligner:
    """Aligns distinct words and numbers them."""

    def __init__(self, first_path: str, second_path: str):
        self.first, self.second = byte_level_coder(first_path), piece_coder(second_path)
        self.clear()

    def clear(self) -> None:
        self.seen = SeenWords()
        self.sizes = np.zeros((0, 3), np.int64)  # of each word: tokens of both, 1 if it can't be aligned
        self.links = Lists(np.uint64)
        self.groups: list[str] = []

    def read(self, texts: list[str], spell: bool) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words, and where each text begins among them (with the end). ``spell``: write the groups of new words down."""
        text = Bytes([b" " + t.encode("utf-8", "replace") if t else b"" for t in texts])
        begin = word_starts(text)
        end = np.append(begin[1:], len(text.data))[: len(begin)]
        numbers, new = self.seen.look_up(text.hashes(begin, end))
        if len(new):
            edge = np.isin(begin, text.starts)
            self.add(text.raw, begin[new], end[new], (edge | np.append(edge[1:], True))[new], spell)
        return numbers, np.searchsorted(begin, text.starts)

    def add(self, raw: bytes, begin: np.ndarray, end: np.ndarray, alone: np.ndarray, spell: bool) -> None:
        (a, in_a), (b, in_b) = (coder.ids_of(raw, begin, end, alone) for coder in (self.first, self.second))
        bad = (in_a == 0) | (in_b == 0)
        a, b = a[~np.repeat(bad, in_a)], b[~np.repeat(bad, in_b)]
        in_a, in_b = np.where(bad, 0, in_a), np.where(bad, 0, in_b)
        _, last_a, last_b = np.intersect1d(np.cumsum(self.first.sizes[a]), np.cumsum(self.second.sizes[b]), assume_unique=True, return_indices=True)
        word = np.repeat(np.arange(len(begin)), in_a)[last_a]
        self.links.append(a[last_a].astype(np.uint64) << SHIFT | b[last_b].astype(np.uint64), np.bincount(word, minlength=len(begin)))
        self.sizes = np.concatenate([self.sizes, np.stack([in_a, in_b, bad], axis=1)])
        if spell:
            self.groups += self.spelled(a, b, last_a, last_b, in_a + in_b)

    @staticmethod
    def spelled(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The groups of each word as text, each with a semicolon behind it."""
        parts = np.empty(len(a) + len(b), object)
        for ids, last, others, mark in ((a, last_a, np.append(0, last_b[:-1] + 1), "|"), (b, last_b, last_a + 1, ";")):
            group = np.searchsorted(last, np.arange(len(ids)))
            signs = np.full(len(ids), ",", object)
            signs[last] = mark
            parts[np.arange(len(ids)) + others[group]] = np.array(list(map(str, ids.tolist())), object) + signs if len(ids) else []
        parts, ends = parts.tolist(), np.cumsum(sizes).tolist()
        return ["".join(parts[i:j]) for i, j in zip([0, *ends], ends, strict=False)]


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])
    return total[starts[1:]] - total[starts[:-1]]


def text_rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def pair_counts(docs: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """How often each pair of tokens ends at the same byte in column text: a, b (ids), n.

    ``first_path`` is a byte-level vocabulary file of the tokenizers library,
    ``second_path`` a sentencepiece model; both must be readable by every executor.
    In each pair the bytes of one token end with those of the other, so there are no
    more pairs than the tokens of both vocabularies have bytes, whatever the corpus.
    Texts that a tokenizer changes are left out, null and empty ones too.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = WordAligner(first_path, second_path)
        same = same_bytes(aligner.first, aligner.second)
        exact, other, seen = np.zeros(len(same), np.int64), {}, np.zeros(0, np.int64)

        def settle() -> None:
            weights = np.repeat(seen, np.diff(aligner.links.starts))
            a, b = (aligner.links.values >> SHIFT).astype(np.int64), (aligner.links.values & LOW).astype(np.int64)
            whole = same[a] == b
            np.add.at(exact, a[whole], weights[whole])
            pairs, which = np.unique(aligner.links.values[~whole], return_inverse=True)
            n = np.zeros(len(pairs), np.int64)
            np.add.at(n, which, weights[~whole])
            for pair, more in zip(pairs.tolist(), n.tolist(), strict=True):
                other[pair] = other.get(pair, 0) + more

        for batch in batches:
            for i, j in chunks(batch["text"].tolist(), ALIGNED_TOGETHER):
                numbers, starts = aligner.read(batch["text"].iloc[i:j].tolist(), False)
                good = sums(aligner.sizes[numbers, 2], starts) == 0
                more = np.bincount(numbers[np.repeat(good, np.diff(starts))], minlength=len(aligner.seen))
                more[: len(seen)] += seen
                seen = more
                if len(seen) > REMEMBERED:
                    settle()
                    aligner.clear()
                    seen = seen[:0]
        settle()
        yield pd.DataFrame({"n": [exact], "b": [same], "a": [None]})
        pairs = np.fromiter(other, np.uint64, len(other))
        yield pd.DataFrame({"n": [list(other.values())], "b": [pairs & LOW], "a": [pairs >> SHIFT]})

    counted = stored(text_rows(docs).mapInPandas(count, "a array<long>, b array<long>, n array<long>"), "pair-counts")
    # The vectors have a place for each id and are added up by place; only the other pairs are grouped by both ids.
    exact = counted.where("a is null").select(F.posexplode(F.arrays_zip("b", "n")).alias("a", "at")).groupBy("a").agg(F.max("at.b").alias("b"), F.sum("at.n").alias("n"))
    other = counted.where("a is not null").select(F.inline(F.arrays_zip("a", "b", "n"))).groupBy("a", "b").agg(F.sum("n").alias("n"))
    return exact.select(F.col("a").cast("long"), "b", "n").where("n > 0").union(other)


def align_tokens(docs: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document.

    ``docs`` has columns doc_id and text; others are ignored. Both tokenizers read a
    space, then the text; strings of special tokens are ordinary text. One row per row
    of ``docs``: doc_id; n_a and n_b, tokens of either; n_groups, stretches between
    bytes at which tokens of both end; n_links, pairs of tokens that end together (one
    a group); n_best, links whose pair is the most frequent of its second id in the
    corpus, ties included; count_sum, the sum of the links' frequencies; groups, the
    ids of each group as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts that a
    tokenizer changes, have zeros and no groups. For the files see `pair_counts`, whose
    result, limited by the vocabularies, goes to every task.
    """
    counts = pair_counts(docs, first_path, second_path).toPandas()
    pairs = counts["a"].to_numpy(np.uint64) << SHIFT | counts["b"].to_numpy(np.uint64)
    order = np.argsort(pairs)
    pairs, n = pairs[order], counts["n"].to_numpy(np.int64)[order]
    highest = np.zeros(int((pairs & LOW).max()) + 1 if len(pairs) else 0, np.int64)
    np.maximum.at(highest, (pairs & LOW).astype(np.int64), n)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = WordAligner(first_path, second_path)
        worth = np.zeros((0, 3), np.int64)  # of each word: links, best links, sum of their frequencies
        for batch in batches:
            for i, j in chunks(batch["text"].tolist(), ALIGNED_TOGETHER):
                if len(aligner.seen) > REMEMBERED:
                    aligner.clear()
                    worth = worth[:0]
                numbers, starts = aligner.read(batch["text"].iloc[i:j].tolist(), True)
                links, at = aligner.links.take(np.arange(len(worth), len(aligner.seen)))
                often = n[np.searchsorted(pairs, links)] if len(links) else np.zeros(0, np.int64)
                best = often == highest[(links & LOW).astype(np.int64)]
                worth = np.concatenate([worth, np.stack([np.diff(at), sums(best, at), sums(often, at)], axis=1)])
                good = sums(aligner.sizes[numbers, 2], starts) == 0
                found = np.where(good[:, None], sums(np.concatenate([aligner.sizes[:, :2], worth], axis=1)[numbers], starts), 0)
                words, edges = [aligner.groups[k] for k in numbers.tolist()], starts.tolist()
                groups = ["".join(words[a:b])[:-1] if ok else "" for a, b, ok in zip(edges, edges[1:], good.tolist(), strict=False)]
                rows = pd.DataFrame(found[:, [0, 1, 2, 2, 3, 4]], columns=["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"])
                yield rows.assign(doc_id=batch["doc_id"].iloc[i:j].astype("Int64").array, groups=groups)

    return text_rows(docs).mapInPandas(describe, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
