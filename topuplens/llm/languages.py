"""Language proportions of documents: expectation-maximisation over letter trigrams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.llm.quality import fold

SLOTS = 1 << 15     # trigrams are hashed to this many slots
SMOOTHING = 0.2     # added to each slot's count
PENALTY = 3.0       # log-likelihood a further language must gain, times the log of the text's trigrams
STEPS = 30
UNKNOWN = "und"


@dataclass
class LanguageModel:
    names: list[str]
    chances: np.ndarray  # of each slot (rows) in each language (columns)


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count trigrams of all rows that have a text and a language.

    Each task adds up counts per language; the driver gets one number per language and
    slot, however many documents there are. Without such rows no language is known.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    table = (rows.mapInArrow(_counts, "lang string, slot int, n long")
             .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(table["lang"].to_pylist()))
    counts = np.full((SLOTS, len(names)), SMOOTHING)
    column = {name: k for k, name in enumerate(names)}
    counts[table["slot"].to_numpy(), [column[x] for x in table["lang"].to_pylist()]] += table["n"].to_numpy()
    return LanguageModel(names, counts / counts.sum(axis=0))


def detect_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_shares`` to every row.

    A document is a mixture of languages. Expectation-maximisation estimates the
    proportions; languages enter in their order as long as the likelihood gains more
    than the penalty. ``lang_pred`` has the largest share, ``lang_score`` is that share,
    or for one language its probability against the others, and ``lang_shares`` maps all
    chosen languages to their shares. Null texts and texts without letters are ``und``
    with score 0. Existing columns of these names are replaced.
    """
    added = ["lang_pred", "lang_score", "lang_shares"]
    docs = docs.drop(*added)
    schema = docs.selectExpr("*", "'' as lang_pred", "0.0D as lang_score", "cast(map() as map<string, double>) as lang_shares").schema
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_mixture(text.as_py(), shared.value) for text in batch.column(at)]
            new = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                   pa.array([list(f[2].items()) for f in found], pa.map_(pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *added])

    return docs.mapInArrow(add, schema)


_LETTERS: list[np.ndarray] = []


def trigrams(text: str) -> np.ndarray:
    """Slots of the letter trigrams of a text; anything between letters is one blank."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool))
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint32)
    letters = _LETTERS[0][codes]
    if not letters.any():
        return np.empty(0, dtype=np.int64)
    codes = np.where(letters, codes, 32)
    codes = codes[letters | np.append(True, letters[:-1])]
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    return (mixed * np.uint32(0x27D4EB2F) >> np.uint32(17)).astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
            total = totals.setdefault(lang, np.zeros(SLOTS, dtype=np.int64))
            total += np.bincount(trigrams(text.as_py()), minlength=SLOTS)
    for lang, total in totals.items():
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots), pa.string()), pa.array(slots.astype(np.int32)),
                                          pa.array(total[slots])], names=["lang", "slot", "n"])


def _mixture(text: str | None, model: LanguageModel) -> tuple[str, float, dict[str, float]]:
    grams = trigrams(text or "")
    if not len(grams) or not model.names:
        return UNKNOWN, 0.0, {}
    counts = np.bincount(grams, minlength=SLOTS)
    slots = np.flatnonzero(counts)
    chances, counts = model.chances[slots], counts[slots]
    alone = counts @ np.log(chances)
    shares = _proportions(chances, counts)
    order = np.argsort(-shares, kind="stable")
    chosen, best = [int(np.argmax(alone))], float(alone.max())
    part = np.ones(1)
    for language in order.tolist():
        if language in chosen:
            continue
        trial = _proportions(chances[:, [*chosen, language]], counts)
        gained = float(counts @ np.log(chances[:, [*chosen, language]] @ trial))
        if gained - best <= PENALTY * np.log(len(grams) + 1):
            break
        chosen, best, part = [*chosen, language], gained, trial
    if len(chosen) == 1:
        score = float(1 / np.exp(alone - alone.max()).sum())
        return model.names[chosen[0]], score, {model.names[chosen[0]]: 1.0}
    top = int(np.argmax(part))
    return model.names[chosen[top]], float(part[top]), {model.names[k]: float(p) for k, p in zip(chosen, part)}


def _proportions(chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mixture weights by expectation-maximisation from equal shares."""
    shares = np.full(chances.shape[1], 1 / chances.shape[1])
    total = counts.sum()
    for _ in range(STEPS):
        new = shares * ((counts / (chances @ shares)) @ chances) / total
        if np.abs(new - shares).max() < 1e-3:
            return new
        shares = new
    return shares


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned without the held-out third."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_languages(docs.where(fold() != 1))
    return detect_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold() == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_shares")
