"""Finds test items of a benchmark in training texts.

The items' words form an inverted index with BM25 weights, each divided by the
item's own total, so that a score is the share of an item that a passage covers.
Every passage of every text is a query for all items above a threshold. Following
block-max WAND, sums of the terms' largest weights within blocks of items rule out
nearly all items before any is scored. Items retrieved
are then verified: enough of both the question and the answer must stand in the
text, word by word.
"""

from __future__ import annotations

import re
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.texthash import LETTER, Bytes, among, runs
from claimlens.llm.textudf import by_text

#: Share of an item's BM25 weight that a passage must cover, and of its question's and answer's word triples.
MIN_SCORE, MIN_OVERLAP = 0.5, 0.6
#: Words that a question and an answer have at least: one word changed within so many leaves more than MIN_OVERLAP of their triples.
PART_WORDS = 10
K1, B = 1.2, 0.75
BLOCK_ITEMS = 4
#: Items in one index, which goes to every executor; more items are searched in turns.
INDEX_ITEMS = 4_000
DIGIT = np.zeros(256, bool)
DIGIT[ord("0") : ord("9") + 1] = True
LEAKS = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>"


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-case words, and where each text's words begin (with the end of the last)."""
    text = Bytes([t.lower().encode("utf-8", "replace") + b"\n" for t in texts])
    begin, end = runs((LETTER | DIGIT)[text.data])
    return text.hashes(begin, end), np.searchsorted(begin, text.starts)


def word_runs(words: np.ndarray, n: int) -> set:
    """All runs of ``n`` words."""
    return set(zip(*(words[i : len(words) - n + 1 + i].tolist() for i in range(n)), strict=True)) if len(words) >= n else set()


def overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of a part's word triples, or of the whole part if it is shorter, in a passage; 1 for a part without words."""
    n = min(3, len(part))
    return len(word_runs(part, n) & word_runs(passage, n)) / len(word_runs(part, n)) if n else 1.0


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's text, and its last lines or sentences, as few as have PART_WORDS words; an item too short for two such parts is a question alone."""
    parts = re.split(r"(?<=[.!?:])\s+|\n+", text.strip())
    before = np.cumsum(np.diff(hashed_words(parts)[1]))  # words up to the end of each part
    cut = int(np.searchsorted(before, before[-1] - PART_WORDS, "right"))
    if cut == 0 or before[cut - 1] < PART_WORDS:
        return text.strip(), ""
    return " ".join(parts[:cut]), " ".join(parts[cut:])


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions starts[i], starts[i] + 1, ... for counts[i] entries each, in a row."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


class ItemStatistics(NamedTuple):
    """What scores need to know of all items: terms (sorted) with the number of items that have them, items with words, their words, the longest one's."""

    terms: np.ndarray
    spread: np.ndarray
    items: int
    words: int
    longest: int

    @classmethod
    def of(cls, texts: list[str]) -> ItemStatistics:
        words, starts = hashed_words(texts)
        lengths = np.diff(starts)
        terms, term = np.unique(words, return_inverse=True)
        pairs = np.unique(term * max(1, len(texts)) + np.repeat(np.arange(len(texts)), lengths))
        return cls(terms, np.bincount(pairs // max(1, len(texts)), minlength=len(terms)), int((lengths > 0).sum()), int(lengths.sum()), int(lengths.max(initial=0)))

    def merged(self, other: ItemStatistics) -> ItemStatistics:
        terms, which = np.unique(np.concatenate([self.terms, other.terms]), return_inverse=True)
        spread = np.bincount(which, np.concatenate([self.spread, other.spread]), len(terms)).astype(np.int64)
        return ItemStatistics(terms, spread, self.items + other.items, self.words + other.words, max(self.longest, other.longest))


class ItemIndex:
    """Postings of terms with normalized BM25 weights, their maxima by block of items and overall."""

    def __init__(self, items: list[tuple[int, str]], min_score: float = MIN_SCORE, known: ItemStatistics | None = None):
        """``known`` describes all items where these are only some of them."""
        self.min_score = min_score
        known = known or ItemStatistics.of([text for _, text in items])
        words, starts = hashed_words([text for _, text in items])
        full = np.flatnonzero(np.diff(starts) > 0)
        self.ids = np.array([items[i][0] for i in full], np.int64)
        self.parts = [[hashed_words([part])[0] for part in question_and_answer(items[i][1])] for i in full]
        lengths = np.diff(starts)[full]
        owner = np.repeat(np.arange(len(full)), lengths)
        self.passage = max(16, known.longest)
        self.terms, term = np.unique(words, return_inverse=True)
        posting, counts = np.unique(term * max(1, len(full)) + owner, return_counts=True)
        term, item = posting // max(1, len(full)), posting % max(1, len(full))
        spread_over = known.spread[np.searchsorted(known.terms, self.terms)]
        rarity = np.log(1 + (known.items - spread_over + 0.5) / (spread_over + 0.5))
        weight = rarity[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[item] / max(1, known.words / max(1, known.items))))
        self.weight = weight / np.bincount(item, weight, len(full))[item]
        self.item, self.first = item, np.searchsorted(term, np.arange(len(self.terms) + 1))

        # Of each item, the terms most common among items that together stay below half the least score
        # can't bring a passage there alone. The other, telling ones must bring the rest.
        order = np.lexsort((term, -spread_over[term], item))
        running = np.cumsum(self.weight[order])
        before = np.concatenate([[0.0], running])[np.searchsorted(item[order], item[order])]
        telling = np.zeros(len(item), bool)
        telling[order] = running - before > min_score / 2
        self.least_telling = min_score / 2 - 1e-9

        # The largest weight of each telling term within each block of items.
        self.blocks = -(-len(full) // BLOCK_ITEMS)
        key, which = np.unique(term[telling] * max(1, self.blocks) + item[telling] // BLOCK_ITEMS, return_inverse=True)
        self.block_max = np.zeros(len(key))
        np.maximum.at(self.block_max, which, self.weight[telling])
        self.block = key % max(1, self.blocks)
        self.block_first = np.searchsorted(key // max(1, self.blocks), np.arange(len(self.terms) + 1))
        self.sieve = np.zeros(1 << 20, bool)
        self.sieve[(self.terms[np.diff(self.block_first) > 0] & np.uint64(0xFFFFF)).astype(np.int64)] = True

    def scores(self, passage: np.ndarray, term: np.ndarray, open_blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passages, items and scores at or above the least one, of items in blocks still open (passage * blocks + block, sorted).

        The input is one row per passage and distinct term.
        """
        counts = self.first[term + 1] - self.first[term]
        at, passage = spread(self.first[term], counts), np.repeat(passage, counts)
        keep = np.isin(passage * self.blocks + self.item[at] // BLOCK_ITEMS, open_blocks)
        pair, which = np.unique(passage[keep] * len(self.ids) + self.item[at[keep]], return_inverse=True)
        score = np.bincount(which, self.weight[at[keep]], len(pair))
        found = score >= self.min_score
        return pair[found] // len(self.ids), pair[found] % len(self.ids), score[found]

    def leaks(self, texts: list[str], min_overlap: float = MIN_OVERLAP) -> list[list[dict]]:
        """The verified items in each text."""
        found: list[dict[int, dict]] = [{} for _ in texts]
        if not len(self.ids):
            return [[] for _ in texts]
        words, starts = hashed_words(texts)
        # Passages are twice as long as the longest item and overlap by half, so one of them holds any item whole.
        # Steps number the halves of all texts, with a spare one after each; passage i is steps i - 1 and i.
        steps = np.diff(starts) // self.passage + 2
        first_step = np.cumsum(steps) - steps
        total = int(steps.sum())

        def step_of(at: np.ndarray) -> np.ndarray:
            owner = np.searchsorted(starts, at, "right") - 1
            return first_step[owner] + (at - starts[owner]) // self.passage

        known = np.flatnonzero(self.sieve[(words & np.uint64(0xFFFFF)).astype(np.int64)])
        known = known[among(words[known], self.terms)]
        term = np.searchsorted(self.terms, words[known])
        counts = self.block_first[term + 1] - self.block_first[term]
        at = spread(self.block_first[term], counts)
        bound = np.bincount(np.repeat(step_of(known), counts) * self.blocks + self.block[at], self.block_max[at], total * self.blocks).reshape(total, self.blocks)
        bound[1:] += bound[:-1].copy()
        passage, block = np.nonzero(bound >= self.least_telling)
        hopeful, number = np.unique(passage, return_inverse=True)
        text = np.searchsorted(first_step, hopeful, "right") - 1
        begin = np.maximum(starts[text] + (hopeful - first_step[text] - 1) * self.passage, starts[text])
        end = np.minimum(starts[text] + (hopeful - first_step[text] + 1) * self.passage, starts[text + 1])
        at, passage = spread(begin, end - begin), np.repeat(np.arange(len(hopeful)), end - begin)
        keep = among(words[at], self.terms)
        rows = np.unique(passage[keep] * len(self.terms) + np.searchsorted(self.terms, words[at[keep]]))
        passages, items, scores = self.scores(rows // len(self.terms), rows % len(self.terms), number * self.blocks + block)
        for passage, item, score in zip(passages.tolist(), items.tolist(), scores.tolist(), strict=True):
            here = words[begin[passage] : end[passage]]
            question, answer = (overlap(part, here) for part in self.parts[item])
            leak = {"item_id": int(self.ids[item]), "score": score, "question_overlap": question, "answer_overlap": answer}
            of_text = found[text[passage]]
            if min(question, answer) >= min_overlap and score > of_text.get(item, {"score": 0.0})["score"]:
                of_text[item] = leak
        return [list(by_item.values()) for by_item in found]


def leaks_of(index: Broadcast, min_overlap: float, texts: list[str]) -> list[list[dict]]:
    return index.value.leaks(texts, min_overlap)


def with_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """``docs`` with a column ``leaks``: the benchmark items found in each text.

    ``docs`` has a column text, ``items`` the columns item_id and text. A leak has
    item_id, score (largest share of the item's BM25 weight in one passage) and the
    shares of the question's and the answer's word triples found there. Null and
    empty texts leak nothing; items without words or id are never found; an item
    listed twice is found twice. A column named leaks is replaced, all others and
    all rows are kept.
    """
    session = docs.sparkSession
    items = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    turns = -(-items.count() // INDEX_ITEMS)

    def part(turn: int) -> list[tuple[int, str]]:
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn) if turns > 1 else items
        return sorted((r["item_id"], r["text"]) for r in rows.collect())

    known = None
    if turns > 1:  # scores must not depend on which items share an index
        known = reduce(ItemStatistics.merged, (ItemStatistics.of([text for _, text in part(turn)]) for turn in range(turns)))
    found = []
    for turn in range(turns):
        index = session.sparkContext.broadcast(ItemIndex(part(turn), min_score, known))
        found.append(by_text(partial(leaks_of, index, min_overlap), LEAKS))
    return docs.withColumn("leaks", F.concat(*found) if found else F.array().cast(LEAKS))
