"""Quality scores from document statistics, by kernel ridge regression and calibration.

Every text becomes a short list of statistics: shares of kinds of characters,
lengths of words, repetition. Random Fourier features of these approximate a
Gaussian kernel, so a linear model on them draws curved boundaries. Its normal
equations are sums over rows: every task adds up its own, and Spark adds the
sums. An isotonic curve, fitted on rows that the regression has not seen, turns
the regression's output into a probability.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from rowtide.llm.batches import append_columns, column

FEATURES = 192          # random cosines; the kernel's error shrinks with their square root
SPREAD = 4.0            # width of the kernel, in standard deviations of the statistics
RIDGE = 1e-3            # penalty on a weight, per row
LIMIT = 5.0             # standard deviations beyond which a statistic counts no further
STEPS = 500             # of the regression's output that the calibration tells apart
CALIBRATION_PART = 4    # one in so many labelled rows calibrates instead of training

STATISTICS = ("log_length", "log_words", "letters", "capitals", "digits", "spaces", "lines", "symbols", "top_symbol", "sentence_ends",
              "commas", "word_length", "word_spread", "short_words", "marked_words", "capital_words", "symbol_words",
              "repeated_neighbours", "top_word", "fresh_words", "squeezed", "non_ascii")
SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "!\"#$%&'()*+/:;<=>?@[\\]^_`{|}~"]] = True


def statistics_of(text: str | None) -> list[float]:
    """The ``STATISTICS`` of a whole text; all are zero for a null or empty one."""
    if not text:
        return [0.0] * len(STATISTICS)
    raw = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = len(raw)
    words = text.split()
    n = max(len(words), 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)
    used = Counter(words)
    symbols = np.where(SYMBOLS, counts, 0)
    capitals, small = int(counts[65:91].sum()), int(counts[97:123].sum())
    marked = sum(k for w, k in used.items() if len(w) > 1 and not w[-1].isalnum() and not w[-2].isalnum())
    bare = sum(k for w, k in used.items() if not any(map(str.isalnum, w)))
    return [
        math.log1p(len(text)), math.log1p(len(words)), (capitals + small) / size, capitals / max(capitals + small, 1),
        counts[48:58].sum() / size, (counts[32] + counts[9]) / size, math.log1p(100 * counts[10] / n), symbols.sum() / size,
        symbols.max() / size, counts[46] / n, counts[44] / n, math.log1p(lengths.mean()), math.log1p(lengths.std()),
        float((lengths < 3).mean()), marked / n, sum(k for w, k in used.items() if w.isupper() and len(w) > 1) / n, bare / n,
        sum(a == b for a, b in zip(words, words[1:])) / n, max(used.values(), default=0) / n, math.log1p(len(used)) / math.log1p(n),
        len(zlib.compress(raw, 1)) / (size + 20), counts[128:].sum() / size]


def add_statistics(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``statistics``, the numbers that :func:`statistics_of` takes from each text."""
    def start():
        return lambda texts: [[statistics_of(t) for t in texts.to_pylist()]]

    return append_columns(df, [text], start, [StructField("statistics", ArrayType(DoubleType()))], keep)


@dataclass
class QualityModel:
    """Scaling of the statistics, weights of the random features, and the calibration curve."""

    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None           # the regression's outputs that the curve is given at, ascending
    probability: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """The constant one, the scaled statistics and their random cosines."""
        scaled = np.clip((statistics - self.mean) / self.deviation, -LIMIT, LIMIT)
        noise = np.random.default_rng(12)
        directions = noise.normal(scale=1 / SPREAD, size=(len(self.mean), FEATURES))
        cosines = np.cos(scaled @ directions + noise.uniform(0, 2 * np.pi, FEATURES)) * math.sqrt(2 / FEATURES)
        return np.hstack([np.ones((len(scaled), 1)), scaled, cosines])

    def predict(self, statistics: np.ndarray) -> np.ndarray:
        output = self.features(statistics) @ self.weights
        return output if self.raw is None else np.interp(output, self.raw, self.probability)


def _matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy(zero_copy_only=False).reshape(len(statistics), -1)


def _sums(model: QualityModel):
    """Each task's part of the normal equations, one row per cell of the upper triangle."""
    width = 1 + len(model.mean) + FEATURES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width + 1))
        for batch in batches:
            x = model.features(_matrix(batch.column(0)))
            total += x.T @ np.column_stack([x, batch.column(1).to_numpy()])
        i, j = np.triu_indices(width, 0, width + 1)
        cells = total[i, j]
        if cells[0]:        # the number of rows
            yield pa.RecordBatch.from_arrays([pa.array(i, "int32"), pa.array(j, "int32"), pa.array(cells)], names=["i", "j", "cell"])

    return run


def train(labelled: DataFrame) -> QualityModel | float:
    """A model from all rows of ``statistics``, ``label`` (0 or 1) and ``part``, a number that deals the rows.

    Where ``part`` is divisible by ``CALIBRATION_PART`` a row calibrates; the others
    train. What reaches this process has a fixed size whatever the number of rows.
    If either lot lacks one of the labels, the result is label 1's share (0.5
    without any label), which then scores every text.
    """
    labelled = labelled.where("statistics is not null and label in (0, 1)")
    calibrates = F.col("part") % CALIBRATION_PART == 0
    lots = labelled.groupBy(calibrates.alias("c")).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("ones")).collect()
    if len(lots) < 2 or any(r["ones"] in (0, r["n"]) for r in lots):
        return sum(r["ones"] for r in lots) / sum(r["n"] for r in lots) if lots else 0.5
    spread = labelled.select(F.posexplode("statistics").alias("i", "x")).groupBy("i").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("deviation")).orderBy("i").collect()
    model = QualityModel(np.array([r["mean"] for r in spread]), np.array([r["deviation"] or 1.0 for r in spread]))

    rows = labelled.where(~calibrates).select("statistics", F.col("label").cast("double"))
    cells = rows.mapInArrow(_sums(model), "i int, j int, cell double").groupBy("i", "j").agg(F.sum("cell").alias("cell")).toPandas()
    width = 1 + len(spread) + FEATURES
    equations = np.zeros((width, width + 1))
    equations[cells["i"], cells["j"]] = cells["cell"]
    moments = np.triu(equations[:, :width], 1).T + equations[:, :width]
    penalty = np.full(width, RIDGE * moments[0, 0])
    penalty[0] = 0
    model.weights = np.linalg.solve(moments + np.diag(penalty) + 1e-9 * np.eye(width), equations[:, width])

    scored = score(labelled.where(calibrates), model, ["label"])
    step = F.round(F.greatest(F.least("score", F.lit(2.0)), F.lit(-1.0)) * STEPS) / STEPS
    steps = scored.groupBy(step.alias("raw")).agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    curve = IsotonicRegression(featuresCol="raw", weightCol="weight").fit(steps)
    model.raw, model.probability = curve.boundaries.toArray(), curve.predictions.toArray()
    return model


def score(df: DataFrame, model: QualityModel | float, keep: list[str]) -> DataFrame:
    """``keep`` and ``score``, the probability of label 1, from the column ``statistics``."""
    if isinstance(model, float):
        return df.select(*[column(c) for c in keep], F.lit(model).alias("score"))
    return append_columns(df, ["statistics"], lambda: lambda x: [model.predict(_matrix(x))], [StructField("score", DoubleType())], keep)
