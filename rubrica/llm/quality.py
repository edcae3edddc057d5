"""Text quality by a regularised quadratic discriminant over document statistics.

Each class of labelled documents (good, bad) is a normal distribution with its own
mean and covariance. Covariances are shrunk towards a diagonal, so statistics that
hardly vary within a class cannot blow up a score. A document's score is the
logistic of the difference of its two log densities.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rubrica.llm.storage import written

SHRINKAGE = 0.1
ACCEPTED = 0.7
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
STOPS = b".,;:\n "
SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in STOPS)
STATISTICS = ("words", "word_length", "upper", "digits", "symbols", "stops", "lines", "distinct", "commonest",
              "short_lines", "repeated_lines", "bare_symbols")


def statistics(text: bytes) -> list[float]:
    """The statistics of one text, transformed to be roughly normal: logs of counts, arcsines of shares."""
    words, lines = text.split(), text.split(b"\n")
    size, n = max(len(text), 1), max(len(words), 1)
    counts = Counter(words)
    shares = [
        *((len(text) - len(text.translate(None, kind))) / size for kind in (UPPER, DIGITS, SYMBOLS, STOPS)),
        min(1.0, len(lines) / n), len(counts) / n, max(counts.values(), default=0) / n,
        sum(len(line) < 30 for line in lines) / len(lines), 1 - len(set(lines)) / len(lines),
        sum(c for w, c in counts.items() if len(w) == 1 and w in SYMBOLS) / n,
    ]
    return [float(np.log1p(len(words))), float(np.log1p(size / n)), *np.arcsin(np.sqrt(shares)).tolist()]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _statistics(texts: pa.Array) -> pa.Array:
    return pa.array([statistics(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts.cast(pa.binary())],
                    pa.list_(pa.float64()))


@dataclass(frozen=True)
class Discriminant:
    """Per class its mean, inverse Cholesky factor of the covariance and constant log term."""
    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        distances = [((x - m) @ f.T) ** 2 for m, f in zip(self.means, self.factors)]
        bad, good = (c - d.sum(axis=1) / 2 for c, d in zip(self.constants, distances))
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant | None:
    """Fit on ``x`` (statistics) and ``label`` (0 or 1). None unless both labels have two rows at least.

    Only counts, sums and sums of products per label come to the driver.
    """
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    x = [F.col("x")[i] for i in range(size)]
    rows = (labelled.where("label in (0, 1)").groupBy("label")
            .agg(F.count("*").alias("n"), F.array(*[F.sum(v) for v in x]).alias("sums"),
                 F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products")).orderBy("label").collect())
    if len(rows) < 2 or min(r["n"] for r in rows) < 2:
        return None
    total = sum(r["n"] for r in rows)
    means, factors, constants = [], [], []
    for row in rows:
        mean = np.array(row["sums"]) / row["n"]
        second = np.zeros((size, size))
        for (i, j), value in zip(pairs, row["products"]):
            second[i, j] = second[j, i] = value / row["n"]
        covariance = second - np.outer(mean, mean)
        own = np.diag(covariance).clip(0)
        covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(own + own.mean()) + 1e-6 * np.eye(size)
        factor = np.linalg.cholesky(covariance)
        means.append(mean)
        factors.append(np.linalg.inv(factor))
        constants.append(np.log(row["n"] / total) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(constants))


def held_out(key: str = "doc_id"):
    """A fixed quarter of the documents that no model learns from; null ids are not in it."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def score_column(model: Discriminant | None):
    """A column function from statistics to scores; without a model nothing speaks against a text, so 1."""
    @F.arrow_udf("double")
    def score(x: pa.Array) -> pa.Array:
        if model is None or len(x) == 0:
            return pa.array(np.ones(len(x)))
        return pa.array(model.scores(x.flatten().to_numpy().reshape(len(x), -1)))

    return score


def quality_scores(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key and ``score``, the chance that ``labels.quality`` is 1.

    Learns from labelled documents outside the held-out quarter. Null and empty texts
    are scored by their (zero) statistics like all others.
    """
    described = written(documents.select(key, _statistics(text).alias("x")), "text_statistics")
    marked = labels.select(F.col(key).alias("marked"), F.col("quality").alias("label"))
    model = fit(described.where(~held_out(key)).join(marked, F.col(key) == F.col("marked")))
    return described.select(key, score_column(model)("x").alias("score"))


def keep_good(documents: DataFrame, labels: DataFrame, accepted: float = ACCEPTED, key: str = "doc_id",
              text: str = "text") -> DataFrame:
    """``documents`` whose text scores at least ``accepted``, with all their columns.

    The statistics are computed once to learn from and once to filter by, so no text is shuffled.
    """
    marked = labels.select(F.col(key).alias("marked"), F.col("quality").alias("label"))
    described = documents.where(~held_out(key)).select(key, _statistics(text).alias("x"))
    model = fit(described.join(marked, F.col(key) == F.col("marked")))
    return documents.where(score_column(model)(_statistics(text)) >= accepted)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Job: quality score and verdict of every document."""
    tables = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return quality_scores(*tables).select("doc_id", held_out().alias("held_out"), "score",
                                          (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
