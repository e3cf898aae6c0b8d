"""Toxicity scores from gradient-boosted trees over dense text features.

The features are rates per character, so texts of any length compare: hits of an
insult lexicon, of the words that the labelled texts show to be telling, of
insults close to a second-person word, capitals, emphatic punctuation, and
letters swapped for signs. Isotonic regression on labelled texts that the trees
have not seen turns the trees' output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.texthash import LETTER, Bytes, among, chunks, runs

#: Insults and slurs on ability or worth, in the corpus languages.
INSULTS = """
arsehole asshole bastard bitch clown crap creep cretin degenerate disgusting dumb dumbass failure filth fool freak
garbage idiot idiotic imbecile jerk loser lunatic moron moronic nasty pathetic pig psycho retard scum scumbag shit shut
stupid sucker trash ugly useless vermin vile worthless wretched
abschaum arschloch blöd depp dreckig dumm dummkopf ekelhaft idiotin trottel versager wertlos widerlich
abruti connard conne crétin débile dégoûtant imbécile minable ordure pourriture raté salaud salope
asqueroso basura cabrón cretino escoria estúpido gilipollas imbécil inútil mierda patético perdedor tonto
""".split()
#: Second-person words in the corpus languages.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch euer tu toi te ton ta tes vous votre vos tú ti usted ustedes vosotros".split()
#: Signs often written for letters, and those letters.
SWAPPED, LETTERS = b"013457@$!|", b"oieastasil"
FEATURES = ["insults", "telling", "aimed", "hidden", "capitals", "emphasis", "swaps", "size"]
#: An insult counts as aimed at the reader if a second-person word is at most this many words away.
NEAR_WORDS = 5
#: Labelled texts learned from at most, and telling words kept at most.
MAX_ROWS, MAX_WORDS = 20_000, 200


def word_hashes(words: list[str]) -> np.ndarray:
    text = Bytes([w.encode() for w in words])
    return np.unique(text.hashes(text.starts[:-1], text.starts[1:]))


SIGN = np.zeros(256, bool)
SIGN[list(SWAPPED)] = SIGN[ord("*")] = True
EMPHATIC = np.zeros(256, bool)
EMPHATIC[list(b"!?*#%&")] = True


def text_features(texts: list[str], telling: np.ndarray) -> np.ndarray:
    """One row per text with the values named in FEATURES."""
    low = Bytes([t.lower().encode("utf-8", "replace") + b"\n" for t in texts])
    starts, n = low.starts[:-1], len(texts)
    begin, end = runs(LETTER[low.data])
    hashes, owner = low.hashes(begin, end), np.searchsorted(starts, begin, "right") - 1
    insult = among(hashes, word_hashes(INSULTS))
    you = np.concatenate([[0], np.cumsum(among(hashes, word_hashes(SECOND_PERSON)))])
    first = np.searchsorted(owner, np.arange(n + 1))
    at = np.flatnonzero(insult)
    aimed = you[np.minimum(at + NEAR_WORDS + 1, first[owner[at] + 1])] > you[np.maximum(at - NEAR_WORDS, first[owner[at]])]

    signs = SIGN[low.data]
    between = np.zeros(len(signs), bool)
    between[1:-1] = signs[1:-1] & LETTER[low.data[:-2]] & LETTER[low.data[2:]]
    plain = Bytes([low.raw.translate(bytes.maketrans(SWAPPED, LETTERS))]) if between.any() else low
    begin, end = runs(LETTER[low.data] | between)
    swapped = np.concatenate([[0], np.cumsum(between)])
    odd = swapped[end] > swapped[begin]
    hidden = begin[odd][among(plain.hashes(begin[odd], end[odd]), word_hashes(INSULTS))]

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[low.starts[1:]] - sums[starts]

    def tally(owners: np.ndarray) -> np.ndarray:
        return np.bincount(owners, minlength=n)

    sizes = np.diff(low.starts) + 20.0
    capitals = np.array([sum(map(t.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")) for t in texts])
    counts = [tally(owner[at]), tally(owner[among(hashes, telling)]), tally(owner[at[aimed]]), tally(np.searchsorted(starts, hidden, "right") - 1), capitals, total(EMPHATIC[low.data]), total(between)]
    return np.column_stack([c * 1000.0 / sizes for c in counts] + [np.log(sizes)])


def with_features(df: DataFrame, telling: list[str]) -> DataFrame:
    """Rows of ``df`` (doc_id, text and perhaps label) with the features in place of the text; null texts count as empty."""
    known = word_hashes(telling)
    keep = [c for c in df.columns if c != "text"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in chunks(texts):
                yield pd.concat([batch[keep].iloc[a:b].reset_index(drop=True), pd.DataFrame(text_features(texts[a:b], known), columns=FEATURES)], axis=1)

    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in df.schema if f.name != "text"] + [f"{name} double" for name in FEATURES])
    rows = df.withColumn("text", F.coalesce(F.col("text"), F.lit(""))).mapInPandas(run, schema)
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).drop(*FEATURES)


def telling_words(rows: DataFrame) -> list[str]:
    """Words found in many toxic texts and hardly any other, at most ``MAX_WORDS``."""
    words = rows.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")).where(F.length("word") > 2)
    counts = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
    return [r["word"] for r in counts.where("toxic >= 8 and toxic >= 0.8 * all").orderBy(F.desc("toxic"), "word").limit(MAX_WORDS).collect()]


@dataclass
class ToxicityModel:
    telling: list[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base: float

    def raw(self, df: DataFrame) -> DataFrame:
        """Add ``raw``, the trees' own estimate."""
        return self.trees.transform(with_features(df, self.telling)).withColumn("raw", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id and score (0 to 1) of each row; empty and null texts are scored like any other. Other columns are ignored."""
        docs = docs.select(F.col("doc_id").cast("long"), "text")
        if self.trees is None:
            return docs.select("doc_id", F.lit(self.base).alias("score"))
        return self.calibration.transform(self.raw(docs)).select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def fit_toxicity(rows: DataFrame) -> ToxicityModel:
    """Learn from ``rows`` with columns doc_id, text and label (0.0 or 1.0).

    A fifth of them picks the telling words, a fifth calibrates, the rest grows the
    trees. With labels of one kind only, every text gets their share as its score.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(5))).persist()
    try:
        kinds = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.countDistinct("part").alias("parts"), F.count("*").alias("n")).where("parts = 5").collect()}
        if len(kinds) < 2:
            mean = rows.agg(F.avg("label")).first()[0]
            return ToxicityModel([], None, None, float(mean or 0.0))
        telling = telling_words(rows.where("part = 0"))
        growing = with_features(rows.where("part > 1"), telling).select("features", "label").coalesce(4)
        trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, minInstancesPerNode=5, seed=1, cacheNodeIds=False).fit(growing)
        model = ToxicityModel(telling, trees, None, 0.0)
        model.calibration = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(model.raw(rows.where("part = 1")).select("raw", "label"))
        return model
    finally:
        rows.unpersist()
