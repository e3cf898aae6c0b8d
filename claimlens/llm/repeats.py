"""Removal of long byte strings that occur more than once in a corpus.

Two suffixes agree for ``length`` bytes exactly if neighbours in the suffix array
do. The array is never built whole. Suffixes fall into buckets by a hash of their
first bytes, and each task sorts one bucket at a time, by 64-bit hashes of the
strings: only whether they are equal matters, not which comes first. Which suffixes need sorting,
and how long ties are settled, rests on a difference cover: positions whose
remainders by a period are in a fixed set. For any two positions there is a distance
below the period at which both meet the cover, so

* strings that agree for ``length`` bytes hold cover positions from which the next
  ``length - period + 1`` bytes agree. Suffixes without such a position near are out.
* cover positions that agree for ``length + period - 1`` bytes (equal ranks) settle
  every suffix up to the next such position. Only one of equals, the first, still
  shows its suffixes to the others.

What is left, mostly at the ends of repeated passages, is compared suffix by suffix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import likely, parts_for, stored
from claimlens.llm.texthash import Bytes, chunks, split_by

LENGTH = 400
#: Perfect difference sets by period: the differences of the members modulo the period are all numbers below it.
COVERS = {
    31: [1, 5, 11, 24, 25, 27],
    91: [0, 1, 3, 9, 27, 49, 56, 61, 77, 81],
    183: [0, 1, 3, 16, 23, 28, 42, 76, 82, 86, 119, 137, 154, 175],
}

#: Characters of text whose suffixes a task prepares at once.
SORTED_TOGETHER = 6_000_000

SUFFIXES = "part int, hashes binary, weights binary, keys binary, sizes binary, told boolean"
REPEATED = "key binary, hashes binary, first binary"


def period_for(length: int) -> int:
    """The longest period that fits twice into ``length``; the longer, the fewer positions are in the cover."""
    fitting = [period for period in COVERS if 2 * period <= length]
    if not fitting:
        raise ValueError(f"length must be at least {2 * min(COVERS)}")
    return max(fitting)


def cover_positions(sizes: np.ndarray, length: int, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Cover positions of each text from which ``length`` bytes follow, and how many each text has."""
    cover, room = np.array(COVERS[period]), np.maximum(sizes - length + 1, 0)
    counts = room // period * len(cover) + np.searchsorted(cover, room % period)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return number // len(cover) * period + cover[number % len(cover)], counts


def suffix_rows(hashes: np.ndarray, counts: np.ndarray, keys: list[bytes], parts: int, short: bool) -> Iterator[pd.DataFrame]:
    """Suffixes of several texts dealt to buckets, packed by bucket.

    ``hashes`` has ``counts[i]`` entries of text i. Those that several texts here
    share are known to repeat: their texts are told at once, and only the first
    travels on for all, with weight two. A common passage thus loads its bucket
    with one entry per batch. ``short`` keeps 32 bits of each hash, for sieving.
    """
    part = (hashes >> np.uint64(32)) % np.uint64(parts)
    if short:
        hashes = part << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)
    owner = np.repeat(np.arange(len(keys)), counts)
    order = np.lexsort((owner, hashes))
    hashes, owner, part = hashes[order], owner[order], part[order].astype(np.int64)
    new = np.diff(hashes, prepend=~hashes[:1]) != 0
    group = np.cumsum(new) - 1
    size = np.bincount(group, minlength=1)
    distinct = new | (np.diff(owner, prepend=-1) != 0)
    told = distinct & ~new & (size[group] > 1)

    def packed(rows: np.ndarray, told: bool) -> pd.DataFrame:
        by_owner = rows[np.argsort(owner[rows], kind="stable")]
        where = owner[by_owner] % parts if told else part[by_owner]  # what is known needs no bucket of its own
        order, first = split_by(where, parts)
        rows = by_owner[order]
        out = []
        for p in np.flatnonzero(np.diff(first)):
            mine = rows[first[p] : first[p + 1]]
            texts, sizes = np.unique(owner[mine], return_counts=True)
            kept = hashes[mine].astype(np.uint32) if short and not told else hashes[mine]
            out.append((p, kept.tobytes(), np.minimum(size[group[mine]], 2).astype(np.uint8).tobytes(), b"".join(keys[t] for t in texts), sizes.astype(np.uint32).tobytes(), told))
        return pd.DataFrame(out, columns=["part", "hashes", "weights", "keys", "sizes", "told"])

    yield packed(np.flatnonzero(new), False)
    yield packed(np.flatnonzero(told), True)


def repeated(suffixes: DataFrame, parts: int, short: bool) -> DataFrame:
    """The hashes of each text that occur more than once, and for which of them the text is the first of all."""

    def grouped(keys: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The rows in order of their texts, and where each text begins (with the end)."""
        order = np.lexsort((keys[:, 1], keys[:, 0], keys[:, 0] % np.uint64(parts)))
        keys, hashes, first = keys[order], hashes[order], first[order]
        new = np.any(np.diff(keys, axis=0, prepend=~keys[:1]) != 0, axis=1) if len(keys) else np.zeros(0, bool)
        return keys, hashes, first, np.append(np.flatnonzero(new), len(keys))

    def send_back(keys: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> pd.DataFrame:
        """What was found, packed by groups of texts, so that a text with hits in many buckets makes no row in each."""
        keys, hashes, first, starts = grouped(keys, hashes, first)
        to = (keys[starts[:-1], 0] % np.uint64(parts)).astype(np.int64)
        edges = np.append(np.flatnonzero(np.diff(to, prepend=-1)), len(to))
        rows = []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            mine = slice(starts[a], starts[b])
            rows.append((int(to[a]), keys[starts[a:b]].tobytes(), np.diff(starts[a : b + 1]).astype(np.uint32).tobytes(), hashes[mine].tobytes(), first[mine].tobytes()))
        return pd.DataFrame(rows, columns=["texts", "keys", "sizes", "hashes", "first"])

    def by_text(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.repeat(np.frombuffer(b"".join(rows["keys"]), np.uint64).reshape(-1, 2), np.frombuffer(b"".join(rows["sizes"]), np.uint32), axis=0)
        keys, hashes, first, starts = grouped(keys, np.frombuffer(b"".join(rows["hashes"]), np.uint64), np.frombuffer(b"".join(rows["first"]), np.bool_))
        return pd.DataFrame([(keys[a].tobytes(), hashes[a:b].tobytes(), first[a:b].tobytes()) for a, b in zip(starts[:-1], starts[1:], strict=True)], columns=["key", "hashes", "first"])

    def sort_bucket(bucket: pd.DataFrame) -> pd.DataFrame:
        known, open_ = bucket[bucket["told"]], bucket[~bucket["told"]]

        def unpacked(rows: pd.DataFrame, kind: type) -> tuple[np.ndarray, np.ndarray]:
            keys = np.frombuffer(b"".join(rows["keys"]), np.uint64).reshape(-1, 2)
            return np.repeat(keys, np.frombuffer(b"".join(rows["sizes"]), np.uint32), axis=0), np.frombuffer(b"".join(rows["hashes"]), kind).astype(np.uint64)

        keys, hashes = unpacked(open_, np.uint32 if short else np.uint64)
        if short:
            hashes |= np.uint64(bucket["part"].iloc[0]) << np.uint64(32)
        weights = np.frombuffer(b"".join(open_["weights"]), np.uint8)
        order = np.lexsort((keys[:, 0], hashes))
        keys, hashes, weights = keys[order], hashes[order], weights[order].astype(np.int64)
        new = np.diff(hashes, prepend=~hashes[:1]) != 0
        # Copies of one text may arrive from several batches; they count once.
        again = ~new & (np.diff(keys[:, 0], prepend=~keys[:1, 0]) == 0)
        group = np.cumsum(new) - 1
        total = np.bincount(group, np.where(again, 0, weights), minlength=1)
        most = np.zeros(len(total))
        np.maximum.at(most, group, weights)
        keep = (np.maximum(total, most)[group] > 1) & ~again if len(group) else np.zeros(0, bool)
        told_keys, told_hashes = unpacked(known, np.uint64)
        return send_back(np.concatenate([keys[keep], told_keys]), np.concatenate([hashes[keep], told_hashes]), np.concatenate([new[keep], np.zeros(len(told_keys), bool)]))

    found = suffixes.groupBy("part").applyInPandas(sort_bucket, "texts int, keys binary, sizes binary, hashes binary, first binary")
    return found.groupBy("texts").applyInPandas(by_text, REPEATED)


def values(field: bytes | None, kind: type = np.uint64) -> np.ndarray:
    """The values in a binary field, none for null."""
    return np.frombuffer(field or b"", kind)


def marked(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in [start, start + length) for any start."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.clip(starts, 0, size), 1)
    np.add.at(change, np.clip(starts + length, 0, size), -1)
    return np.cumsum(change[:-1]) > 0


class Suspect:
    """One text in which something may repeat, with what is known so far."""

    def __init__(self, text: bytes, sieved: np.ndarray, ranks: np.ndarray, first: np.ndarray, parts: int, length: int):
        self.text, size = Bytes([text]), len(text)
        self.size, self.length, period = size, length, period_for(length)
        room = max(0, size - length + 1)
        # Suffixes that have a cover position with a repeated string within reach.
        short = length - period + 1
        at, _ = cover_positions(np.array([size]), short, period)
        hashes = self.text.hashes(at, at + short)
        hashes = (hashes >> np.uint64(32)) % np.uint64(parts) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)
        self.open = marked(at[np.isin(hashes, sieved)] - period + 1, period, room)
        # Cover positions whose rank can settle some of these.
        at, _ = cover_positions(np.array([size]), length + period - 1, period)
        reach = np.concatenate([[0], np.cumsum(self.open)])
        self.ranked = at[reach[np.minimum(at + period, room)] > reach[np.minimum(at, room)]]
        self.ranks = self.text.hashes(self.ranked, self.ranked + length + period - 1)
        self.settled = marked(self.ranked[np.isin(self.ranks, ranks)], period, room)
        shown = marked(self.ranked[np.isin(self.ranks, ranks[first])], period, room)
        self.sorted = np.flatnonzero(self.open & ~self.settled | shown)
        self.suffixes = self.text.hashes(self.sorted, self.sorted + length)

    def spans(self, found: np.ndarray) -> np.ndarray:
        """Begin and end of each stretch covered by repeated strings."""
        starts = np.concatenate([np.flatnonzero(self.settled), self.sorted[np.isin(self.suffixes, found)]])
        edge = np.flatnonzero(np.diff(marked(starts, self.length, self.size), prepend=False, append=False))
        return edge.reshape(-1, 2)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Texts that hold a string of ``length`` bytes which also starts elsewhere, in the same text or another.

    ``docs`` has a column text, read as UTF-8. One row per distinct text with
    anything to remove: key (its 16-byte MD5 digest), spans (array of [start, end) in
    bytes: all bytes covered by such strings, which may overlap), kept (the other
    bytes). A text that occurs in several rows repeats as a whole if it is long
    enough. Null and shorter texts have nothing to remove. ``length`` must be at
    least twice the shortest period.
    """
    period = period_for(length)
    texts = docs.select(F.col("text").cast("string").alias("text")).where(F.octet_length("text") >= length).withColumn("key", F.unhex(F.md5("text")))
    parts = parts_for(texts, 10_000_000)

    def sieve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch, short = batch.drop_duplicates("key"), length - period + 1
            texts, keys = batch["text"].tolist(), batch["key"].tolist()
            del batch
            for first, last in chunks(texts, SORTED_TOGETHER):
                hashes, counts = [], []
                raw = [t.encode("utf-8", "replace") for t in texts[first:last]]
                for a, b in chunks(raw):
                    text = Bytes(raw[a:b])
                    at, n = cover_positions(np.diff(text.starts), short, period)
                    at += np.repeat(text.starts[:-1], n)
                    hashes.append(text.hashes(at, at + short))
                    counts.append(n)
                yield from suffix_rows(np.concatenate(hashes), np.concatenate(counts), keys[first:last], parts, True)

    found = repeated(texts.select("key", "text").mapInPandas(sieve, SUFFIXES), parts, True).select("key", F.col("hashes").alias("sieved"))
    copies = texts.groupBy("key").agg(F.count("*").alias("copies"))
    found = stored(copies.join(found, "key", "left").where("copies > 1 or sieved is not null"), "sieved-texts")

    def once(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop_duplicates("key")

    one_each = likely(texts.select("key", "text"), "key", found).mapInPandas(once, "key binary, text string")
    suspects = stored(found.join(one_each, "key").dropDuplicates(["key"]), "suspect-texts")

    def suspect(row: dict) -> Suspect:
        ranks, first = values(row.get("ranks")), values(row.get("first"), np.bool_)
        return Suspect(row["text"].encode("utf-8", "replace"), values(row["sieved"]), ranks, first, parts, length)

    def suffixes(which: str):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for a, b in chunks(batch["text"].tolist(), SORTED_TOGETHER):
                    rows = batch.iloc[a:b].to_dict("records")
                    hashes = [getattr(suspect(row), which) for row in rows]
                    if rows:
                        yield from suffix_rows(np.concatenate(hashes), np.array([len(h) for h in hashes]), [row["key"] for row in rows], parts, False)

        return run

    shared = suspects.where("sieved is not null")
    ranks = repeated(shared.mapInPandas(suffixes("ranks"), SUFFIXES), parts, False).select("key", F.col("hashes").alias("ranks"), "first")
    ranks = stored(ranks, "cover-ranks")
    sorted_ = repeated(shared.join(ranks, "key", "left").mapInPandas(suffixes("suffixes"), SUFFIXES), parts, False)
    sorted_ = stored(sorted_.select("key", F.col("hashes").alias("found")), "repeated-suffixes")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.to_dict("records"):
                text = row["text"].encode("utf-8", "replace")
                spans = np.array([[0, len(text)]]) if row["copies"] > 1 else suspect(row).spans(values(row["found"]))
                if len(spans):
                    edges = [0, *spans.ravel().tolist(), len(text)]
                    rows.append((row["key"], [{"start": a, "end": b} for a, b in spans.tolist()], b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))))
            yield pd.DataFrame(rows, columns=["key", "spans", "kept"])

    return suspects.join(ranks, "key", "left").join(sorted_, "key", "left").mapInPandas(cut, "key binary, spans array<struct<start:long,end:long>>, kept binary")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with every repeated string of ``length`` bytes cut out of its text, wherever it occurs.

    Characters that a cut splits are dropped, and with them any replacement
    characters the text had. All rows and other columns are kept.
    """
    found = stored(repeated_spans(docs, length), "repeated-spans").select(F.col("key").alias("_key"), F.make_valid_utf8(F.col("kept").cast("string")).alias("_kept"))
    texts = docs.join(found, F.unhex(F.md5("text")) == F.col("_key"), "left")
    clean = F.translate("_kept", "\N{REPLACEMENT CHARACTER}", "")
    return texts.withColumn("text", F.when(F.col("_key").isNotNull(), clean).otherwise(F.col("text"))).drop("_key", "_kept")
