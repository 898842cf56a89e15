"""Document quality from a regularised quadratic discriminant.

A text is reduced to a few transformed statistics. Each class is a Gaussian
over them, with its covariance shrunk towards the pooled variances. The score
is the logistic of the difference of log densities; the inverse Cholesky
factors are computed once per model, so scoring is one matrix product a class.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymood.llm.text_bytes import slices, words

STATISTICS = ["log_bytes", "upper", "digits", "symbols", "stops", "excited", "line_ends", "word_length",
              "repeated_words", "compressed"]
SHRINKAGE = 0.1
LEAST_VARIANCE = 1e-3

_KINDS = np.zeros(256, np.int64)  # of a byte: 0 other, 1 upper, 2 lower, 3 digit, 4 symbol, 5 stop, 6 ! or ?, 7 space, 8 line end
for _kind, _characters in enumerate(["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789",
                                     "#$%&*+/<=>@[\\]^_`{|}~", ".,;:", "!?", " \t\r", "\n"], 1):
    _KINDS[np.frombuffer(_characters.encode(), np.uint8)] = _kind


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text. Shares are damped, so that short texts stay near zero."""
    rows = [np.zeros((0, len(STATISTICS)))]
    for part in slices(texts):
        row = part.row_of_byte()
        counts = np.bincount(row * 9 + _KINDS[part.data], minlength=part.rows * 9).reshape(-1, 9)
        total = np.diff(part.starts)
        hashes, owner = words(part)
        n_words = np.bincount(owner, minlength=part.rows)
        again = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        repeated = np.bincount(owner[1:][again], minlength=part.rows)
        packed = np.array([len(zlib.compress(part.data[a:b], 1)) - 8 for a, b in zip(part.starts, part.starts[1:])])
        share = lambda count, of: np.sqrt(count / (of + 40.0))
        visible = total - counts[:, 7] - counts[:, 8]
        rows.append(np.column_stack([
            np.log1p(total), share(counts[:, 1], total), share(counts[:, 3], total), share(counts[:, 4], total),
            share(counts[:, 5], total), share(counts[:, 6], total), share(counts[:, 8], total),
            np.log((visible + 50) / (n_words + 10)), share(repeated, n_words), np.log((packed + 100) / (total + 200)),
        ]))
    return np.concatenate(rows)


@dataclass
class QualityModel:
    """Means, inverse Cholesky factors and constants of the two classes (0, 1)."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of statistics."""
        logs = [constant - 0.5 * (((statistics - mean) @ factor.T) ** 2).sum(axis=1)
                for mean, factor, constant in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def _statistics_column(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        table = text_statistics(texts)
        ends = np.arange(0, table.size + 1, table.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(table.ravel()))

    return statistics(text.cast("string"))


def with_statistics(docs: DataFrame, text: str = "text", into: str = "statistics") -> DataFrame:
    """Add the text's statistics as an array column; a null text counts as empty."""
    return docs.withColumn(into, _statistics_column(F.col(text)))


def fit_quality(labelled: DataFrame, label: str = "quality", statistics: str = "statistics") -> QualityModel:
    """Fit the classes' Gaussians on rows with statistics and a label of 0 or 1.

    Spark sums the statistics and their products over all rows; only these sums
    reach the driver. Rows with another label are left out. A class without
    rows takes the mean and covariance of all rows and a small prior; without any
    rows every score is a half.
    """
    size = len(STATISTICS)
    x = [F.col(statistics)[i] for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = (labelled.where(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int").alias("class"))
            .agg(F.count("*").alias("n"), *[F.sum(c) for c in x], *[F.sum(x[i] * x[j]) for i, j in pairs]).collect())
    count, total, products = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for row in sums:
        count[row["class"]] = row["n"]
        total[row["class"]] = row[2:2 + size]
        for (i, j), value in zip(pairs, row[2 + size:]):
            products[row["class"], i, j] = products[row["class"], j, i] = value
    rows = max(count.sum(), 1)
    everything = total.sum(axis=0) / rows
    spread = products.sum(axis=0) / rows - np.outer(everything, everything)
    pooled = np.diag(np.maximum(np.diag(spread), LEAST_VARIANCE))
    means, factors, constants = [], [], []
    for k in range(2):
        mean = total[k] / count[k] if count[k] else everything
        covariance = products[k] / count[k] - np.outer(mean, mean) if count[k] else spread
        # With fewer rows than a covariance has terms, lean on the pooled variances.
        weight = max(SHRINKAGE, size / (size + count[k]))
        root = np.linalg.cholesky((1 - weight) * covariance + weight * pooled + LEAST_VARIANCE * np.eye(size))
        means.append(mean)
        factors.append(np.linalg.inv(root))
        constants.append(np.log((count[k] + 1) / (count.sum() + 2)) - np.log(np.diag(root)).sum())
    return QualityModel(np.array(means), np.array(factors), np.array(constants))


def quality_score(model: QualityModel, statistics: Column) -> Column:
    """Column with the probability (0 to 1) that a document is good."""
    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.scores(rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))))

    return score(statistics)
