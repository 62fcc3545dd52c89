"""Score document quality with a kernel classifier on document statistics.

Each text becomes a few shape statistics (letter case, symbols, repetition,
word and line lengths).  Random Fourier features turn them into a vector whose
dot products approximate a Gaussian kernel; ridge regression on those vectors
needs only the sums X'X and X'y, which every partition adds up for itself.
Isotonic regression on labelled documents kept out of the fit turns the ridge
value into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklens.llm.word_hashes import hash_shingles, hash_words
from tasklens.sources.tables import read_table, write_version

N_FEATURES = 384
RIDGE = 1e-3
PARTIAL_SUMS = 32

_BYTES = np.arange(256)
#: Groups of bytes whose share of a text is a statistic.
_GROUPS = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 97) & (_BYTES <= 122),
    (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, list(b"#*$%&|<>@^~=+/\\{}[]_")),
    np.isin(_BYTES, list(b"!?")),
    np.isin(_BYTES, list(b".,;:")),
    _BYTES == 32,
    _BYTES == 10,
    _BYTES >= 128,
]).astype(float)
N_STATISTICS = len(_GROUPS) + 8


def statistics(text: str | None) -> np.ndarray:
    """The statistics of one text; a null or empty text has zeros."""
    out = np.zeros(N_STATISTICS)
    if not text:
        return out
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    out[: len(_GROUPS)] = _GROUPS @ np.bincount(data, minlength=256) / len(data)
    words = hash_words(text)
    if n := len(words):
        runs = hash_shingles(words, 3)
        _, times = np.unique(words, return_counts=True)
        lines = text.split("\n")
        out[len(_GROUPS) :] = [
            np.log1p(n) / 5,
            len(data) / n / 10,
            len(times) / n,
            times.max() / n,
            np.mean(words[1:] == words[:-1]) if n > 1 else 0,
            1 - len(np.unique(runs)) / len(runs),
            1 - len(set(lines)) / len(lines),
            np.log1p(n / len(lines)) / 5,
        ]
    return out


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` of every row of ``docs`` (doc_id, text)."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "stats": [statistics(t) for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(measure, "doc_id long, stats array<double>")


@dataclass
class QualityModel:
    center: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    steps: tuple[np.ndarray, np.ndarray] | None = None  # ridge values and their probabilities

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of the standardized statistics, and a constant."""
        waves = np.cos((stats - self.center) / self.scale @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(stats), 1))])

    def ridge_values(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.ridge_values(stats), *self.steps), 0, 1)


def _matrix(batch: pd.DataFrame) -> np.ndarray:
    return np.stack(batch["stats"].to_numpy()) if len(batch) else np.empty((0, N_STATISTICS))


def train(labelled: DataFrame, max_documents: int = 200_000, seed: int = 7) -> QualityModel:
    """Fit on ``labelled`` (doc_id, stats, label 0 or 1), a stored table.

    At most about ``max_documents`` rows are used, chosen by a hash of their
    id; a fifth of them calibrates the scores.  Without labelled rows, every
    score is 0.5.
    """
    labelled = labelled.filter(F.col("label").isin(0, 1))
    n = labelled.count()
    if not n:
        even = np.array([0.0, 1.0]), np.array([0.5, 0.5])
        still = np.zeros(N_STATISTICS), np.ones(N_STATISTICS), np.zeros((N_STATISTICS, N_FEATURES)), np.zeros(N_FEATURES)
        return QualityModel(*still, np.zeros(N_FEATURES + 1), even)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("quality sample")), F.lit(1_000_000))
    sample = labelled.filter(draw < int(min(1.0, max_documents / n) * 1e6))
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0
    moments = sample.agg(*[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(N_STATISTICS)]).first()
    center, spread = np.array(moments[:N_STATISTICS]), np.array(moments[N_STATISTICS:])
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(N_STATISTICS, N_FEATURES)) / np.sqrt(N_STATISTICS)
    model = QualityModel(center, np.where(spread > 1e-9, spread, 1.0), directions, rng.uniform(0, 2 * np.pi, N_FEATURES))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((N_FEATURES + 1, N_FEATURES + 2))
        for batch in batches:
            x = model.features(_matrix(batch))
            total += x.T @ np.column_stack([x, batch["label"]])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    fitted = sample.filter(~calibrates).select("stats", "label").coalesce(PARTIAL_SUMS)
    partial = fitted.mapInPandas(add_up, "sums binary").collect()
    total = sum(np.frombuffer(r["sums"]).reshape(N_FEATURES + 1, -1) for r in partial)
    penalty = RIDGE * max(1.0, total[-1, -2]) * np.eye(N_FEATURES + 1) / N_FEATURES
    model.weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    def value(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"features": model.ridge_values(_matrix(batch)), "label": batch["label"].astype(float)})

    scored = sample.filter(calibrates).select("stats", "label").mapInPandas(value, "features double, label double")
    if scored.isEmpty():  # a handful of labels: the ridge value itself is the score
        model.steps = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    else:
        fit = IsotonicRegression().fit(scored)
        model.steps = (fit.boundaries.toArray(), fit.predictions.toArray())
    return model


def score(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) from a table of statistics."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.scores(_matrix(batch))})

    return measured.select("doc_id", "stats").mapInPandas(apply, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    measured = write_version(document_statistics(read_table(spark, data_dir, "documents")), spark, "statistics")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(write_version(measured.join(labels, "doc_id").filter(~held_out), spark, "labelled_statistics"))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score(measured, model).select("doc_id", held_out.alias("held_out"), "score", predicted)
