"""Groups of documents whose sets of word shingles are nearly the same.

Documents with equal sets are one class from the start. For the others, two sets
with a Jaccard similarity of s or more share one of their first (1 - s) * n + 1
shingles in any fixed order. With shingles that very many documents have put last,
documents that share one of those first shingles form small canopies, and every
similar pair lies in a canopy together.

Within a canopy, shingles are hashed into groups and the groups' counts are a
document's point in an R-tree. The sum of the smaller coordinates of two corners
bounds how many shingles any two documents below them can share, which rules out
most before any set is moved; the sets of the rest are compared. Documents already known to be connected
are not compared again, so a group of copies costs little more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import likely, parts_for, stored
from claimlens.llm.texthash import Bytes, among, chunks, mixed, run_hashes, runs, split_by
from claimlens.operators.components import connected_components

WORDS, PERCENT = 5, 75
#: Entries of an R-tree node, and coordinates of a point at least.
FANOUT = 32
#: The most frequent shingles are put last: at most so many (4 MB), each in more than so many documents.
COMMON_SHINGLES, COMMON_DOCUMENTS = 500_000, 8
#: Documents of a canopy in one task; larger canopies are compared part by part.
CANOPY_ROWS = 4_000
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def shingle_sets(texts: list[str], words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of words; a shorter text has its whole sequence, one without words nothing."""
    text = Bytes([t.encode("utf-8", "replace").lower() + b" " for t in texts])  # on bytes, lower() changes A to Z only
    begin, end = runs(~SPACE[text.data])
    hashes = text.hashes(begin, end)
    first = np.searchsorted(begin, text.starts).tolist()
    all_runs = run_hashes(hashes, words)
    return [np.unique(all_runs[a : b - words + 1]) if b - a >= words else run_hashes(hashes[a:b], b - a)[: b > a] ^ np.uint64(b - a) for a, b in zip(first, first[1:], strict=False)]


def digest(shingles: np.ndarray) -> bytes:
    """128 bits that tell sets of hashes apart."""
    spread = mixed(shingles + np.uint64(1))
    return np.array([spread.sum(), np.bitwise_xor.reduce(mixed(spread))]).tobytes()


def count_vector(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each hashed group; about four on average, and a power of two groups."""
    groups = max(FANOUT, 1 << max(0, len(shingles) // 4).bit_length())
    return np.bincount((shingles % np.uint64(groups)).astype(np.int64), minlength=groups).astype(np.uint16)


def folded(points: np.ndarray) -> np.ndarray:
    """Count vectors over half as many groups."""
    half = points.shape[-1] // 2
    return points[..., :half] + points[..., half:]


class CountTree:
    """R-tree over count vectors of one width; only the upper corners of its boxes matter for the bound."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, names: np.ndarray):
        order = np.lexsort((*points.T[:4], sizes))
        self.names = names[order]
        self.levels = [(points[order], sizes[order])]
        while len(self.levels[-1][0]) > FANOUT:
            points, sizes = self.levels[-1]
            starts = np.arange(0, len(points), FANOUT)
            self.levels.append((np.maximum.reduceat(points, starts), np.minimum.reduceat(sizes, starts)))

    def possible(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Entries that may share enough with a point: their overlap must be percent / (100 + percent) of both sizes together."""
        nodes = np.arange(len(self.levels[-1][0]))
        for level in range(len(self.levels) - 1, -1, -1):
            corners, sizes = self.levels[level]
            if level < len(self.levels) - 1:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(corners)]
            shared = np.minimum(corners[nodes], point).sum(axis=1, dtype=np.int64)
            nodes = nodes[(100 + percent) * shared >= percent * (sizes[nodes] + size)]
        return self.names[nodes]


class CountForest:
    """A tree for each width of count vectors, and one with its vectors folded to meet those of half the width.

    Similar sets differ in size by less than a half, so no other widths need to meet.
    """

    def __init__(self, points: list[np.ndarray], sizes: np.ndarray, percent: int):
        self.points, self.sizes, self.percent, self.trees = points, sizes, percent, {}
        widths = np.array([len(p) for p in points])
        for width in np.unique(widths).tolist():
            names = np.flatnonzero(widths == width)
            stack = np.stack([points[i] for i in names])
            self.trees[width, width] = CountTree(stack, sizes[names], names)
            if width // 2 in widths:
                self.trees[width, width // 2] = CountTree(folded(stack), sizes[names], names)

    def possible(self, i: int) -> np.ndarray:
        point, width = self.points[i], len(self.points[i])
        asked = [((width, width), point), ((2 * width, width), point), ((width // 2, width // 2), folded(point))]
        return np.concatenate([self.trees[tree].possible(p, self.sizes[i], self.percent) for tree, p in asked if tree in self.trees])


def hopeful(points: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be similar to another one, by their count vectors."""
    forest, found = CountForest(points, sizes, percent), np.zeros(len(points), bool)
    for i in range(len(points)):
        if not found[i]:
            near = forest.possible(i)
            found[near] |= len(near) > 1
    return found


def linked(sets: list[np.ndarray], percent: int, sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs that connect all sets linked directly or through others, without a pair within an already connected group.

    With ``sides``, only pairs of different sides are compared.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    forest, group, found = CountForest([count_vector(s) for s in sets], sizes, percent), np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        near = forest.possible(i)
        near = near[(near > i) & (group[near] != group[i])]
        if sides is not None:
            near = near[sides[near] != sides[i]]
        if not len(near):
            continue
        joined = np.concatenate([sets[j] for j in near])
        own = sets[i]
        hit = own[np.minimum(np.searchsorted(own, joined), len(own) - 1)] == joined
        shared = np.add.reduceat(hit, np.concatenate([[0], np.cumsum(sizes[near])[:-1]]), dtype=np.int64)
        for j in near[100 * shared >= percent * (sizes[i] + sizes[near] - shared)]:
            if group[i] != group[j]:
                found.append((i, int(j)))
                group[group == group[j]] = group[i]
    return found


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents linked by a similarity of ``percent`` or more, directly or through others.

    ``docs`` has columns doc_id and text; others are ignored. Returns doc_id,
    n_shingles and component_id, the smallest doc_id of the group, for every row.
    Texts without words, null ones included, are linked with nothing. Rows that
    share a doc_id are one document as far as links go. Rows without doc_id get no
    component and link nothing.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = rows.where("doc_id is not null")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            sets = [s for a, b in chunks(texts) for s in shingle_sets(texts[a:b], words)]
            digests = [digest(s) if len(s) else None for s in sets]
            # Shingles of several sets here may be common in all documents; their counts travel with the first row.
            distinct = {d: s for d, s in zip(digests, sets, strict=True) if d}
            shingles, counts = np.unique(np.concatenate([*distinct.values(), np.zeros(0, np.uint64)]), return_counts=True)
            often = counts > 2
            frame = pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets], "digest": digests, "point": [count_vector(s).tobytes() for s in sets], "often": None, "counts": None})
            if len(frame):
                frame.loc[frame.index[0], ["often", "counts"]] = [shingles[often].tobytes(), counts[often].astype(np.int64).tobytes()]
            yield frame

    sets = stored(texts.mapInPandas(measure, "doc_id long, n_shingles long, digest binary, point binary, often binary, counts binary"), "shingle-sets")
    classes = sets.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("leader"))
    members = sets.where("digest is not null").select("doc_id", "digest").join(classes, "digest").select("doc_id", "leader")

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for often, counts in zip(batch["often"], batch["counts"], strict=True):
                yield pd.DataFrame({"shingle": np.frombuffer(often, np.int64), "n": np.frombuffer(counts, np.int64)})

    counted = sets.where("often is not null").select("often", "counts").mapInPandas(unpack, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    frequent = counted.where(F.col("n") > COMMON_DOCUMENTS).orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES)
    common = frequent.select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64)
    common = docs.sparkSession.sparkContext.broadcast(np.sort(common))
    parts = parts_for(texts, 50_000_000)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids, names, owners, seen = batch["text"].tolist(), batch["doc_id"].to_numpy(np.int64), [], [], set()
            for a, b in chunks(texts):
                for at, shingles in enumerate(shingle_sets(texts[a:b], words), a):
                    if not len(shingles) or (key := digest(shingles)) in seen:
                        continue
                    seen.add(key)  # equal sets are one class already
                    last = among(shingles, common.value)
                    names.append(np.concatenate([shingles[~last], shingles[last]])[: len(shingles) - -(-percent * len(shingles) // 100) + 1])
                    owners.append(np.full(len(names[-1]), ids[at]))
            if names:
                name, owner = np.concatenate(names), np.concatenate(owners)
                order, first = split_by(((name >> np.uint64(32)) % np.uint64(parts)).astype(np.int64), parts)
                name, owner = name[order].astype(np.uint32), owner[order]
                some = np.flatnonzero(np.diff(first))
                yield pd.DataFrame({"part": some, "names": [name[first[p] : first[p + 1]].tobytes() for p in some], "owners": [owner[first[p] : first[p + 1]].tobytes() for p in some]})

    def gather(part: pd.DataFrame) -> pd.DataFrame:
        """Ties each document to the first one with which it shares a shingle."""
        name, owner = np.frombuffer(b"".join(part["names"]), np.uint32), np.frombuffer(b"".join(part["owners"]), np.int64)
        order = np.lexsort((owner, name))
        name, owner = name[order], owner[order]
        start = np.flatnonzero(np.diff(name, prepend=name[:1] + 1))
        sizes = np.diff(np.append(start, len(name)))
        pairs = np.stack([np.repeat(owner[start], sizes), owner], axis=1)[np.repeat(sizes, sizes) > 1]
        pairs = pairs[np.lexsort(pairs.T)]
        pairs = pairs[np.any(np.diff(pairs, axis=0, prepend=-1), axis=1)] if len(pairs) else pairs
        return pd.DataFrame({"hub": pairs[:, 0], "doc_id": pairs[:, 1]})

    tied = texts.mapInPandas(index, "part int, names binary, owners binary").groupBy("part").applyInPandas(gather, "hub long, doc_id long")
    leaders = members.distinct()
    tied = tied.join(leaders, "doc_id").select("hub", F.col("leader").alias("member"))
    tied = tied.join(leaders.select(F.col("doc_id").alias("hub"), F.col("leader").alias("canopy")), "hub").select("canopy", "member").distinct()
    points = sets.select(F.col("doc_id").alias("member"), "n_shingles", "point").where("n_shingles > 0")

    def placed(canopies: DataFrame) -> DataFrame:
        """Each member with the tasks that compare its canopy; one of several blocks is compared in all pairs of blocks."""
        sizes = canopies.groupBy("canopy").agg(F.ceil(F.count("*") / F.lit(CANOPY_ROWS)).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
        block = F.pmod(F.xxhash64("member"), "blocks").cast("int").alias("block")
        rows = canopies.join(sizes, "canopy").select("canopy", "member", block, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        rows = rows.select("canopy", "member", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        return rows.withColumn("task", F.pmod(F.xxhash64("canopy", "low", "high"), F.lit(8 * parts)).cast("int"))

    def screen(part: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, rows in part.groupby(["canopy", "low", "high"]):
            rows = rows.drop_duplicates("member")
            found.append(rows[hopeful([np.frombuffer(p, np.uint16) for p in rows["point"]], rows["n_shingles"].to_numpy(), percent)])
        return pd.concat(found)[["canopy", "member"]]

    tied = placed(stored(tied, "canopies")).join(points, "member").groupBy("task").applyInPandas(screen, "canopy long, member long")
    tied = placed(stored(tied.distinct(), "hopeful"))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, low, high), rows in part.groupby(["canopy", "low", "high"]):
            rows = rows.sort_values("member").drop_duplicates("member")
            ids = rows["member"].to_numpy()
            texts = rows["text"].tolist()
            sets = [s for a, b in chunks(texts) for s in shingle_sets(texts[a:b], words)]
            found += [(ids[i], ids[j]) for i, j in linked(sets, percent, rows["block"].to_numpy() if low != high else None)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    # Texts take less room than their sets, so they are what moves.
    compared = tied.join(likely(texts, "doc_id", tied.select(F.col("member").alias("doc_id"))).withColumnRenamed("doc_id", "member"), "member")
    links = compared.groupBy("task").applyInPandas(compare, "a long, b long")
    components = connected_components(links, stored)

    result = sets.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").withColumn("node", F.coalesce("leader", "doc_id"))
    result = result.join(components, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": None, "n_shingles": [len(s) for s in shingle_sets(batch["text"].tolist(), words)], "component_id": None}).astype({"doc_id": "Int64", "component_id": "Int64"})

    return result.union(rows.where("doc_id is null").mapInPandas(count, "doc_id long, n_shingles long, component_id long"))
