"""Document quality scores: random Fourier features, ridge regression, isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.llm.words import Words, chunks, shingle_sets
from topuplens.session import materialize

FEATURES = 256       # random Fourier features
RIDGE = 1e-2         # penalty per training row
SCORE_STEPS = 1000   # calibration works on scores rounded to this many steps per unit

#: Byte classes whose shares describe a text.
_CLASSES = {
    "upper": [*range(65, 91)], "lower": [*range(97, 123)], "digit": [*range(48, 58)],
    "stop": [*b".,;:!?"], "quote": [*b"'\"-()"], "symbol": [*b"#$%&*+/<=>@[\\]^_`{|}~"],
    "space": [0x20, 9, 11, 12, 13], "line": [10], "beyond_ascii": [*range(128, 256)],
}


@dataclass
class QualityModel:
    """Scores a vector of statistics: standardise, map to random features, weigh, calibrate."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray         # calibration points: raw score ...
    calibrated: np.ndarray  # ... and share of good documents there

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.centre) / self.scale, -8, 8)
        waves = np.sqrt(2 / FEATURES) * np.cos(z @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(z), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        if not len(self.centre):  # nothing was learned
            return np.full(len(stats), 0.5)
        return np.interp(self.features(stats) @ self.weights, self.raw, self.calibrated)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> QualityModel:
    """Learn from every labelled document (label 1: good, 0: bad; others are ignored).

    Each partition adds up its share of the normal equations; only their totals, whose
    size depends on the number of features alone, reach the driver. Half of the rows
    calibrate a model that was fitted on the other half, and the reverse, so the
    calibration sees honest errors. Without labelled rows every score is 0.5; rows with
    null ids or labels teach nothing; a repeated row counts each time.
    """
    stats = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
             .mapInArrow(_stat_rows, "doc_id long, stats array<double>"))
    marks = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("double").alias("y"))
    rows = materialize(stats.join(marks.where("y in (0, 1)"), "doc_id"), "quality-rows")
    moments = (rows.select(F.posexplode("stats").alias("place", "x")).groupBy("place")
               .agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("spread")).orderBy("place").toPandas())
    rng = np.random.default_rng(4)
    n = len(moments)
    model = QualityModel(moments["mean"].to_numpy(), np.maximum(moments["spread"].to_numpy(), 1e-6),
                         rng.normal(size=(n, FEATURES)) / np.sqrt(max(n, 1)), rng.uniform(0, 2 * np.pi, FEATURES),
                         np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    if not len(moments):
        return model
    totals = (rows.mapInArrow(lambda batches: _normal_sums(model, batches), "half int, slot int, value double")
              .groupBy("half", "slot").agg(F.sum("value").alias("value")).toArrow())
    side = FEATURES + 1
    sums = np.zeros((2, side * side + side))
    sums[totals["half"].to_numpy(), totals["slot"].to_numpy()] = totals["value"].to_numpy()
    halves = np.stack([_solve(sums[1]), _solve(sums[0])])  # row: the half to score; fitted on the other
    bins = (rows.mapInArrow(lambda batches: _raw_scores(model, halves, batches), "raw int, y double")
            .groupBy("raw").agg(F.sum("y").alias("good"), F.count("*").alias("n")).orderBy("raw").toPandas())
    model.weights = _solve(sums[0] + sums[1])
    model.raw = bins["raw"].to_numpy() / SCORE_STEPS
    model.calibrated = isotonic(bins["good"].to_numpy(dtype=float), bins["n"].to_numpy(dtype=float))
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                  score_col: str = "quality_score") -> DataFrame:
    """Add a score from 0 (bad) to 1 (good) to every row; null texts score as empty ones.

    A column named like ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)
    schema = docs.withColumn(score_col, F.lit(0.0)).schema
    at = docs.columns.index(text_col)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(_statistics(w)) for w in chunks(batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([*scores, np.empty(0)]))],
                                             names=[*batch.schema.names, score_col])

    return docs.mapInArrow(add, schema)


def _statistics(words: Words) -> np.ndarray:
    """One row of statistics per document."""
    size = np.diff(words.bounds).astype(float)
    count = np.diff(words.first).astype(float)
    columns = []
    for members in _CLASSES.values():
        table = np.zeros(256, dtype=bool)
        table[members] = True
        total = np.append(0, np.cumsum(table[words.data], dtype=np.int64))
        columns.append(np.diff(total[words.bounds]) / np.maximum(size, 1))
    lines = columns[list(_CLASSES).index("line")] * size + 1
    lengths = np.append(0, np.cumsum(words.ends - words.starts))
    squares = np.append(0, np.cumsum((words.ends - words.starts) ** 2))
    mean = np.diff(lengths[words.first]) / np.maximum(count, 1)
    spread = np.sqrt(np.maximum(np.diff(squares[words.first]) / np.maximum(count, 1) - mean ** 2, 0))
    distinct = [np.diff(shingle_sets(words, n)[1]) / np.maximum(count - n + 1, 1) for n in (1, 3)]
    return np.column_stack([*columns, np.log1p(size), np.log1p(count), mean, spread, np.log1p(count / lines), *distinct])


def _stat_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in chunks(batch.column("text")):
            stats = _statistics(words)
            ends = pa.array(np.arange(len(stats) + 1, dtype=np.int32) * stats.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(words.rows.start, len(stats)),
                 pa.ListArray.from_arrays(ends, pa.array(stats.reshape(-1)))], names=["doc_id", "stats"])


def _training(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    y = batch.column("y").to_numpy()
    stats = batch.column("stats").flatten().to_numpy().reshape(len(y), -1)
    half = (batch.column("doc_id").to_numpy() // 2) % 2
    return stats, y, half


def _normal_sums(model: QualityModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    side = FEATURES + 1
    sums = np.zeros((2, side * side + side))
    seen = False
    for batch in batches:
        stats, y, half = _training(batch)
        for h in (0, 1):
            z = model.features(stats[half == h])
            sums[h] += np.concatenate([(z.T @ z).reshape(-1), z.T @ y[half == h]])
        seen = True
    if seen:
        for h in (0, 1):
            slots = np.arange(sums.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(slots), h, dtype=np.int32)), pa.array(slots),
                                              pa.array(sums[h])], names=["half", "slot", "value"])


def _raw_scores(model: QualityModel, halves: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stats, y, half = _training(batch)
        raw = np.einsum("ij,ij->i", model.features(stats), halves[half])
        steps = np.round(np.clip(raw, -1, 2) * SCORE_STEPS).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(steps), pa.array(y)], names=["raw", "y"])


def _solve(sums: np.ndarray) -> np.ndarray:
    """Ridge weights from the summed normal equations; the constant isn't penalised."""
    side = FEATURES + 1
    gram, target = sums[:side * side].reshape(side, side), sums[side * side:]
    penalty = np.full(side, RIDGE * max(gram[-1, -1], 1) / FEATURES)
    penalty[-1] = 1e-9
    return np.linalg.solve(gram + np.diag(penalty), target)


def isotonic(good: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Non-decreasing shares closest to ``good / n``: neighbours out of order are pooled."""
    blocks: list[list[float]] = []
    for g, m in zip(good, n):
        blocks.append([g, m, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.concatenate([np.full(int(width), g / m) for g, m, width in blocks])


def fold(column: str = "doc_id") -> Column:
    """Fold 0, 1 or 2 of a document, from the checksum of its id; fold 1 is held out."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 3


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned without the held-out third of the labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs.where(fold() != 1), spark.read.parquet(f"{root}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", (fold() == 1).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
