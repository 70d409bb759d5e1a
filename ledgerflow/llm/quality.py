"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics (lengths, shares of
character classes, repetition).  Either class is a Gaussian over these vectors
with its own covariance, shrunk towards a multiple of the identity.  The score
is the posterior of the good class: the difference of two Mahalanobis log
densities, each computed with a Cholesky factor that is inverted once.

Fitting needs only counts, sums and sums of products per class, which Spark
adds up over every labelled row, so a model of any corpus costs one pass and a
few hundred numbers on the driver.

A NULL text counts as empty.  Empty texts have a vector, and so a score, like
any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .splits import held_out

SHRINKAGE = 0.01
THRESHOLD = 0.3

_BYTES = np.arange(256)
_CLASSES = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 48) & (_BYTES <= 57),
        np.isin(_BYTES, list(b".,;:'\"()-?")),
        np.isin(_BYTES, list(b"!#$%&*+/<=>@[\\]^_`{|}~")),
        np.isin(_BYTES, list(b" \t\n\r\x0b\x0c")),
        (_BYTES < 128) | (_BYTES >= 192),
    ],
    axis=1,
).astype(np.float64)


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of one text; shares enter as logarithms, so small ones count.

    All are taken as if 10 words of plain prose in 50 characters followed, so
    that a single capital in a very short text does not make it an outlier.
    """
    text = text or ""
    upper, digits, stops, symbols, spaces, chars = (
        np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256) @ _CLASSES
    )
    words = text.split()
    lines = text.split("\n")
    padded = chars + 50
    shares = (
        (upper + 1) / padded,
        digits / padded,
        (stops + 1) / padded,
        symbols / padded,
        (spaces + 8) / padded,
        sum(map(eq, words, words[1:])) / (len(words) + 10),
        1 - len(set(lines)) / len(lines),
    )
    return [
        float(np.log1p(chars)),
        float(np.log((chars - spaces + 50) / (len(words) + 10))),
        float(np.log((len(set(words)) + 10) / (len(words) + 10))),
        *(float(np.log(s + 0.003)) for s in shares),
    ]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    return texts.map(statistics, na_action=None)


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, 1): mean, inverted Cholesky factor and log prior less half the log determinant."""

    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Posterior of class 1 for rows of ``x``."""
        density = [
            offset - 0.5 * np.square((x - mean) @ white.T).sum(axis=1)
            for mean, white, offset in zip(self.means, self.whiteners, self.offsets)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit_moments(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float) -> Discriminant:
    """The discriminant of per-class counts (2), sums (2, d) and sums of products (2, d, d).

    A class without rows takes the other's moments, so every score is then the prior.
    Without any rows, every score is one half.
    """
    total, d = counts.sum(), sums.shape[1]
    if not total:
        return Discriminant(np.zeros((2, d)), np.zeros((2, d, d)), np.zeros(2))
    scale = np.sqrt(np.maximum(np.diag(products.sum(0)) / total - np.square(sums.sum(0) / total), 1e-6))
    means, whiteners, offsets = [], [], []
    for c in (0, 1):
        k = c if counts[c] else 1 - c
        mean = sums[k] / counts[k]
        cov = (products[k] / counts[k] - np.outer(mean, mean)) / np.outer(scale, scale)
        cov = (1 - shrinkage) * cov + shrinkage * max(np.trace(cov) / len(cov), 1e-3) * np.eye(len(cov))
        factor = np.linalg.cholesky(cov)
        means.append(mean)
        whiteners.append(np.linalg.inv(factor) / scale)
        offsets.append(np.log((counts[c] + 1) / (total + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(whiteners), np.array(offsets))


def fit(docs: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Learn from all rows of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) marks 0 or 1.

    Held-out documents are left out.  Ids that are NULL match nothing.
    """
    marked = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
    x = (
        docs.filter(~held_out(F.col("doc_id")))
        .select("doc_id", text_statistics(F.col("text")).alias("x"))
        .join(marked, "doc_id")
        .select("label", "x")
    )

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, rows in batch.groupby("label"):
                v = np.hstack([np.ones((len(rows), 1)), np.stack(rows["x"].to_numpy())])
                cells = (v.T @ v).ravel()
                yield pd.DataFrame({"label": label, "cell": np.arange(len(cells)), "value": cells})

    summed = x.mapInPandas(moments, "label int, cell int, value double").groupBy("label", "cell").agg(F.sum("value"))
    d = len(statistics("")) + 1
    grams = np.zeros((2, d * d))
    for label, cell, value in summed.collect():
        grams[label, cell] = value
    grams = grams.reshape(2, d, d)
    return fit_moments(grams[:, 0, 0], grams[:, 0, 1:], grams[:, 1:, 1:], shrinkage)


def quality_score(model: Discriminant, text: Column) -> Column:
    """Posterior (0 to 1) that ``text`` is a good document."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype="float64")
        return pd.Series(model.score(np.array([statistics(t) for t in texts])))

    return score(text)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document.

    One row per row of ``documents``: doc_id, held_out, score, predicted (1 from 0.3 up).
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
