"""Whitening of embeddings by an incremental eigendecomposition of their covariance.

No covariance matrix is added up to find the components. Each task keeps the
eigenvalues and eigenvectors of the scatter of the vectors it has seen and changes
them with every centred vector: adding v v' to a matrix with known spectrum moves its
eigenvalues to the roots of a secular equation, one between each two old ones. The
spectra of the tasks are combined in the same way, one eigenvector after the other.
A last pass over all vectors projects them on the components found and removes what
is left of rounding (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import stored

#: An entry c counts as the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Spectra that one task combines.
COMBINED = 16
EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots x of ``1 + sum(weights / (poles - x)) = 0``, for rising poles and positive weights.

    Each root lies above its pole and below the next. It is returned as the number of
    the nearer of the two, and the distance from that pole, which keeps differences
    between roots and poles exact.
    """
    count = len(poles)
    upper = np.append(poles[1:], poles[-1] + weights.sum())
    rows = np.arange(count)
    middle = (poles + upper) / 2
    left = 1 + (weights / (poles - middle[:, None])).sum(axis=1) >= 0
    left[-1] = True
    near = np.where(left, rows, np.minimum(rows + 1, count - 1))
    gaps = poles - poles[near][:, None]
    low = np.where(left, 0.0, poles - poles[near])
    high = np.where(left, np.where(rows == count - 1, upper - poles, middle - poles), 0.0)
    low = np.where(left, low, middle - poles[near])
    x = (low + high) / 2
    below = np.tri(count)
    next_gap = np.append(gaps[rows[:-1], rows[:-1] + 1], np.inf)
    for _ in range(60):
        inverse = 1 / (gaps - x[:, None])
        value = 1 + inverse @ weights
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        squares = inverse * inverse
        lower_slope = (squares * below) @ weights
        upper_slope = squares @ weights - lower_slope
        # Two poles stand for all: a / (own - x) + b / (next - x) + c has the same value and slopes here.
        own, other = gaps[rows, rows] - x, next_gap - x
        a, b = own * own * lower_slope, np.where(np.isinf(other), 0, np.where(np.isinf(other), 1, other) ** 2 * upper_slope)
        far = np.where(np.isinf(other), 1, other)
        c = value - a / own - b / far
        # Root of c (own - t) (far - t) + a (far - t) + b (own - t) = 0 for the step t.
        p = -(c * (own + far) + a + b)
        q = c * own * far + a * far + b * own
        root = np.sqrt(np.maximum(p * p - 4 * c * q, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            steps = np.stack([2 * q / (-p + root), 2 * q / (-p - root)])
        last = np.isinf(other)
        steps[0, last] = steps[1, last] = (own + a / np.where(c == 0, np.inf, c))[last]
        new = x + steps
        fits = (new > low) & (new < high)
        step = np.where(fits[0], new[0], np.where(fits[1], new[1], (low + high) / 2))
        exact = np.abs(value) <= 4 * count * EPS * (1 + np.abs(inverse) @ weights)
        if exact.all():
            break
        x = np.where(exact, x, step)
    return near, x


class Spectrum:
    """Eigenvalues (rising) and eigenvectors (columns) of a growing sum of outer products."""

    def __init__(self, values: np.ndarray, vectors: np.ndarray):
        self.values, self.vectors = values, vectors

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(np.zeros(size), np.eye(size))

    def add(self, v: np.ndarray) -> None:
        """Add the outer product of ``v`` with itself."""
        norm = float(v @ v)
        if norm == 0:
            return
        z, values = self.vectors.T @ v, self.values
        small = 8 * EPS * max(values[-1], norm)
        # Deflation: of components with equal eigenvalues all but one are turned away from v ...
        moved = np.flatnonzero(z * z > small * EPS)
        close = np.flatnonzero(np.diff(values[moved]) <= small)
        if len(close):
            edges = np.flatnonzero(np.diff(close, prepend=-2) > 1)
            for first, last in zip(close[edges], np.append(close[edges[1:] - 1], close[-1]) + 1, strict=True):
                self.turn(moved[first : last + 1], z)
        # ... and components that v hardly touches stay as they are.
        moved = np.flatnonzero(z * z > small * EPS)
        poles, weights = values[moved], z[moved] ** 2
        near, x = secular_roots(poles, weights)
        # Weights for which these roots are exact, so that the eigenvectors are orthogonal.
        gaps = (poles[near][:, None] - poles) + x[:, None]  # root i less pole j
        between = poles[:, None] - poles
        np.fill_diagonal(between, 1)
        ratios = gaps / between
        exact = np.sqrt(np.abs(np.prod(ratios, axis=0)))
        turned = (np.copysign(exact, z[moved]) / -gaps).T
        turned /= np.linalg.norm(turned, axis=0)
        self.vectors[:, moved] = self.vectors[:, moved] @ turned
        values = values.copy()
        values[moved] = poles[near] + x
        order = np.argsort(values, kind="stable")
        self.values, self.vectors = values[order], self.vectors[:, order]

    def turn(self, equal: np.ndarray, z: np.ndarray) -> None:
        """Reflect components of equal eigenvalue so that only the last of them meets v."""
        part = z[equal]
        mirror = part.copy()
        mirror[-1] += np.copysign(np.linalg.norm(part), part[-1])
        mirror /= np.linalg.norm(mirror)
        own = self.vectors[:, equal]
        self.vectors[:, equal] = own - 2 * np.outer(own @ mirror, mirror)
        z[equal] = part - 2 * (part @ mirror) * mirror
        z[equal[:-1]] = 0

    def columns(self) -> dict[str, bytes]:
        return {"values": self.values.tobytes(), "vectors": self.vectors.tobytes()}

    @classmethod
    def read(cls, values: bytes, vectors: bytes) -> Spectrum:
        values = np.frombuffer(values)
        return cls(values.copy(), np.frombuffer(vectors).reshape(len(values), -1).copy())


def usable(vector: str) -> Column:
    """True for vectors without null, infinite or undefined entries."""
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & sound, F.lit(False))


def shifted(rows: pd.Series) -> np.ndarray:
    """The whole numbers that stand for the vectors' entries."""
    return np.floor(SCALE * np.stack(rows.tolist()).astype(np.float64)).astype(np.int64) + SHIFT


class Whitening:
    """What was learned from a table of vectors, and how it applies to vectors of the same length.

    n, totals: number of vectors and the sum of each dimension. components has a unit
    eigenvector in each column, with falling eigenvalues in variances; total_variance
    is the trace of the covariance. identity_error: largest entry, without sign, of the
    whitened vectors' covariance less the identity.
    """

    def __init__(self, n: int, totals: np.ndarray, components: np.ndarray, variances: np.ndarray, total_variance: float):
        self.n, self.totals, self.components, self.variances, self.total_variance = n, totals, components, variances, total_variance
        self.identity_error = 0.0

    def centred(self, rows: pd.Series) -> np.ndarray:
        """n times each vector less the mean, in exact whole numbers."""
        return self.n * shifted(rows) - self.totals

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.n) @ self.components / np.sqrt(self.variances)


def summed(vectors: DataFrame, size: int, part: Callable[[pd.Series], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of a square matrix that ``part`` makes of a batch; each task returns one."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                total += part(batch["vector"])
        yield pd.DataFrame({"at": np.arange(size), "row": list(total)})

    rows = vectors.mapInPandas(run, "at int, row array<double>").select("at", F.posexplode("row")).groupBy("at", "pos").agg(F.sum("col").alias("value")).toPandas()
    matrix = np.zeros((size, size))
    matrix[rows["at"], rows["pos"]] = rows["value"]
    return matrix


def leading_spectrum(vectors: DataFrame, size: int, centred: Callable[[pd.Series], np.ndarray]) -> Spectrum:
    """The spectrum of the sum of outer products of all centred vectors."""

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spectrum = Spectrum.empty(size)
        for batch in batches:
            for v in centred(batch["vector"]) if len(batch) else ():
                spectrum.add(v)
        yield pd.DataFrame([spectrum.columns()])

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        first, *others = (Spectrum.read(a, b) for a, b in zip(rows["values"], rows["vectors"], strict=True))
        for other in others:
            for value, vector in zip(other.values, other.vectors.T, strict=True):
                first.add(np.sqrt(max(value, 0)) * vector)
        return pd.DataFrame([first.columns()])

    schema = "values binary, vectors binary"
    spectra = stored(vectors.mapInPandas(grow, schema), "spectra")
    while (count := spectra.count()) > 1:
        group = F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(-(-count // COMBINED)))
        spectra = stored(spectra.groupBy(group).applyInPandas(combine, schema), "spectra")
    row = spectra.first()
    return Spectrum.read(row["values"], row["vectors"]) if row else Spectrum.empty(size)


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Learn from column ``vector`` (an array of numbers) of all rows; None if no vector is usable.

    Vectors that are null, empty or hold null or non-finite entries are left out, and
    so are those that are not as long as most (the longer, if as many). Components
    without variance are left out too, so vectors that are all equal have none.
    """
    sound = vectors.where(usable("vector")).select("vector")
    whole = F.floor(F.col("entry").cast("double") * SCALE) + SHIFT
    sums = sound.select(F.size("vector").alias("size"), F.posexplode("vector").alias("at", "entry")).groupBy("size", "at").agg(F.count("*").alias("n"), F.sum(whole).alias("total"))
    first = sums.where("at = 0").orderBy(F.desc("n"), F.desc("size")).first()
    if first is None:
        return None
    size, n = first["size"], first["n"]
    totals = np.array([r["total"] for r in sums.where(F.col("size") == size).orderBy("at").collect()], np.int64)
    sound = sound.where(F.size("vector") == size)
    model = Whitening(n, totals, np.eye(size), np.ones(size), 1.0)
    spectrum = leading_spectrum(sound, size, lambda rows: model.centred(rows) / n)
    basis, _ = np.linalg.qr(spectrum.vectors)

    def projected(rows: pd.Series) -> np.ndarray:
        z = model.centred(rows) / n @ basis
        return z.T @ z

    variances, turn = np.linalg.eigh(summed(sound, size, projected) / n)
    variances, components = variances[::-1], (basis @ turn)[:, ::-1]
    kept = variances > size * EPS * max(variances[0], 0)
    model = Whitening(n, totals, components[:, kept], variances[kept], float(variances.sum()))

    def squares(rows: pd.Series) -> np.ndarray:
        z = model.whitened(model.centred(rows))
        return z.T @ z

    if kept.any():
        model.identity_error = float(np.abs(summed(sound, int(kept.sum()), squares) / n - np.eye(int(kept.sum()))).max())
    return model


def whiten(vectors: DataFrame, count: int = 8) -> DataFrame:
    """Each vector on the first ``count`` components of the covariance, scaled to variance one.

    ``vectors`` has columns id and vector; others are ignored. One row per vector and
    component (from 1): id, component, n (vectors learned from), deviation (sum over
    dimensions of the squares of n times the entry less the entries' sum, exact; null
    beyond the range of a long), whitened, explained (the component's share of all
    variance), identity_error. For what is left out see `fit_whitening`. Repeated rows
    are learned from and returned once each.
    """
    model = fit_whitening(vectors)
    schema = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    model.components, model.variances = model.components[:, :count], model.variances[:count]
    kept = len(model.variances)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            centred = model.centred(batch["vector"])
            fits = (centred.astype(float) ** 2).sum(axis=1) < 2.0**63
            deviation = pd.array((centred * centred).sum(axis=1), "Int64")
            deviation[~fits] = pd.NA
            rows = {"id": batch["id"].astype("Int64").repeat(kept).array, "component": np.tile(np.arange(1, kept + 1), len(batch)), "n": model.n}
            rows |= {"deviation": deviation.repeat(kept), "whitened": model.whitened(centred).ravel(), "explained": np.tile(model.variances / model.total_variance, len(batch))}
            yield pd.DataFrame(rows).assign(identity_error=model.identity_error)

    return vectors.where(usable("vector") & (F.size("vector") == len(model.totals))).select(F.col("id").cast("long"), "vector").mapInPandas(apply, schema)
