"""Licence texts and notices within documents.

Fingerprints of all word runs of the templates form an inverted index. Of each
document only winnowed fingerprints are looked up: the least hash in every window
of neighbouring word runs, and those of templates too short for that. Each hit proposes a template at a place, and a banded
alignment of words then tells which part of the template stands there, and where.
"""

from __future__ import annotations

import json
from importlib.resources import files

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from claimlens.llm.decontamination import DIGIT, spread
from claimlens.llm.texthash import LETTER, Bytes, among, run_hashes, runs
from claimlens.llm.textudf import by_text

#: Words in a fingerprint, and neighbouring fingerprints of which the least is kept: four words in common suffice for a hit.
RUN_WORDS, WINDOW = 3, 2
#: Words that may be missing or added before an alignment loses its place.
BAND = 12
MIN_COVERAGE = 0.8

#: Wordings by which licences are declared or granted and rights reserved, and whole licences, by name.
TEMPLATES = json.loads(files("claimlens.llm").joinpath("licences.json").read_text("utf-8"))
MATCHES = "array<struct<template:string,coverage:double,start:long,end:long>>"


def lowered(text: str) -> bytes:
    """The text in lower case, with as many characters: only the dotted capital I would become two."""
    return text.replace("\u0130", "i").lower().encode("utf-8", "replace") + b"\n"


def template_table(spark: SparkSession) -> DataFrame:
    """The built-in wordings as a table with columns template and text."""
    return spark.createDataFrame(list(TEMPLATES.items()), "template string, text string")


def aligned(template: np.ndarray, words: np.ndarray, shift: int) -> np.ndarray:
    """Places in ``words`` matched in order by template words, none more than BAND off ``shift``; as many as possible."""
    width = 2 * BAND + 1
    padded = np.zeros(len(template) + width, np.uint64)
    low = shift - BAND  # template word i meets words[low + i] to words[low + i + width - 1]
    a, b = max(0, low), min(len(words), low + len(padded))
    inside = np.zeros(len(padded), bool)
    if b > a:
        padded[a - low : b - low], inside[a - low : b - low] = words[a:b], True
    best = np.zeros((len(template) + 1, width + 1), np.int32)
    equal = np.zeros((len(template), width), bool)
    for i, word in enumerate(template):
        equal[i] = (padded[i : i + width] == word) & inside[i : i + width]
        # Column d + 1 holds the best with words up to low + i + d; the row before is one place further left.
        row = np.maximum(np.append(best[i, 2:], best[i, -1]), best[i, 1:] + equal[i])
        best[i + 1, 1:] = np.maximum.accumulate(row)
        best[i + 1, 0] = best[i, 1]
        best[i + 1, 1:] = np.maximum(best[i + 1, 1:], best[i + 1, 0])
    places, i, d = [], len(template) - 1, width - 1
    while i >= 0 and d >= 0 and best[i + 1, d + 1]:
        if equal[i, d] and best[i + 1, d + 1] == best[i, d + 1] + 1:
            places.append(low + i + d)
            i -= 1
        elif best[i + 1, d + 1] == best[i + 1, d]:
            d -= 1
        else:
            i, d = i - 1, min(d + 1, width - 1)
    return np.array(places[::-1], np.int64)


class TemplateIndex:
    """Fingerprints of all templates with the places where they occur."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names, self.words, rows = [], [], []
        for name, text in templates:
            body = Bytes([lowered(text)])
            words = body.hashes(*runs((LETTER | DIGIT)[body.data]))
            if len(words) >= RUN_WORDS:
                rows += [(print_, len(self.names), place) for place, print_ in enumerate(run_hashes(words, RUN_WORDS).tolist())]
                self.names.append(name)
                self.words.append(words)
        rows.sort()
        self.prints = np.array([r[0] for r in rows], np.uint64)
        self.sizes = [len(words) for words in self.words]
        self.short = self.prints[[self.sizes[r[1]] < RUN_WORDS + WINDOW - 1 for r in rows]] if rows else self.prints
        self.template, self.place = np.array([r[1] for r in rows], np.int64), np.array([r[2] for r in rows], np.int64)

    def matches(self, texts: list[str], min_coverage: float) -> list[list[dict]]:
        body = Bytes([lowered(t) for t in texts])
        begin, end = runs((LETTER | DIGIT)[body.data])
        words = body.hashes(begin, end)
        first = np.searchsorted(begin, body.starts)
        prints = run_hashes(words, RUN_WORDS)
        least = np.ones(len(prints), bool)
        for away in range(1, WINDOW):  # kept: the least of some window that holds it
            ahead, behind = np.ones(len(prints), bool), np.ones(len(prints), bool)
            ahead[:-away], behind[away:] = prints[:-away] <= prints[away:], prints[away:] <= prints[:-away]
            least &= ahead | behind
        hits = np.flatnonzero(least | among(prints, self.short))
        hits = hits[among(prints[hits], self.prints)]
        found: list[dict] = [{} for _ in texts]
        low, high = np.searchsorted(self.prints, prints[hits]), np.searchsorted(self.prints, prints[hits], "right")
        row, hit = spread(low, high - low), np.repeat(hits, high - low)
        text, template = np.searchsorted(first, hit, "right") - 1, self.template[row]
        shift = hit - self.place[row] - first[text]
        # All hits of a template near one shift stand together in these numbers.
        room = len(words) + max(self.sizes, default=0) + 2 * BAND
        near = (text * len(self.names) + template) * 2 * room + shift + room
        ordered = np.sort(near)
        votes = np.searchsorted(ordered, near + BAND, "right") - np.searchsorted(ordered, near - BAND)
        # If words are changed one by one, (4 * coverage - 3) / 2 hits per template word are left at least; half of them will do.
        size = np.array(self.sizes, np.int64)[template]
        hopeful = np.flatnonzero((votes >= (4 * min_coverage - 3) / 4 * size) & (np.diff(first)[text] >= min_coverage * size))
        tried = set()
        for at in hopeful[np.argsort(-votes[hopeful], kind="stable")].tolist():
            if not any(int(near[at]) + d in tried for d in range(-(BAND // 2), BAND // 2 + 1)):
                tried.add(int(near[at]))
                t = int(text[at])
                found[t].setdefault(int(template[at]), []).append(aligned(self.words[template[at]], words[first[t] : first[t + 1]], int(shift[at])))
        result = []
        for text, by_template in enumerate(found):
            rows = []
            for template, places in ((t, p) for t, known in by_template.items() for p in known):
                size = len(self.words[template])
                if len(places) >= min_coverage * size:
                    a, b = begin[first[text] + places[0]], end[first[text] + places[-1]]
                    start = len(body.raw[body.starts[text] : a].decode("utf-8", "replace"))
                    row = {"template": self.names[template], "coverage": len(places) / size, "start": start, "end": start + len(body.raw[a:b].decode("utf-8", "replace"))}
                    rows.append((-2 * len(places) / (size + places[-1] - places[0] + 1), -size, start, row))
            rows.sort(key=lambda r: r[:3])
            best: list[dict] = []
            for *_, row in rows:
                if all(row["end"] <= other["start"] or row["start"] >= other["end"] for other in best):
                    best.append(row)
            result.append(sorted(best, key=lambda r: r["start"]))
        return result


def with_licences(docs: DataFrame, templates: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``docs`` with a column ``licences``: the templates found in each text, in order.

    ``docs`` has a column text; ``templates``, a small table, has template (its
    name) and text. A match has the template's name, the share of its words found in
    order, and the range of characters from the first to the last of them. Of templates
    that overlap in a text, the one that fits best is given. Null and empty texts match nothing, nor do templates of
    fewer than three words. All rows and other columns are kept; a column named
    licences is replaced.
    """
    rows = templates.where("template is not null and text is not null").select("template", "text").distinct().collect()
    index = docs.sparkSession.sparkContext.broadcast(TemplateIndex(sorted((r["template"], r["text"]) for r in rows)))
    return docs.withColumn("licences", by_text(lambda texts: index.value.matches(texts, min_coverage), MATCHES))
