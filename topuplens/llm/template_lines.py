"""Removal of boilerplate lines whose template recurs across documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.llm.words import Words, chunks, mix

LEADING = 2     # tokens after the token count on the path to a leaf
FIELDS = 4      # the tokens below a leaf form this many fields, of which one may vary
FIELD_WORDS = 4  # a longer field is text of its own, not a variable
FIXED_WORDS = 7  # words that must stay the same around a field that varies
NUMBERED = 3    # the same around numbers, which must also be fewer than the words
MIN_DOCUMENTS = 5

_VARIABLE = np.uint64(0x5851F42D4C957F2D)  # stands for any token with a digit


def drop_template_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Drop lines whose template occurs in ``min_documents`` or more documents.

    Lines are parsed by a tree of fixed depth: token count, then the leading tokens,
    then the rest in four fields. A template is a line whose numbers (tokens with a
    digit) may vary, if it has at least three words and more words than numbers. One
    field of up to four tokens may vary too, such as a name, if seven or more words around
    it are the same. Any other line is only a template of itself, so short sentences that
    begin alike are never taken for one. The document with the smallest id keeps its
    line, so each template survives once.

    Returns all rows and columns of ``docs`` with the text rewritten, plus
    ``n_dropped``, which replaces a column of that name. Lines without words, null texts
    and rows with a null id stay as they are; a text that loses every line becomes empty;
    rows that share an id count as documents but never lose a line to each other.
    """
    docs = docs.drop("n_dropped")
    keys = (docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
            .where("doc is not null").mapInArrow(_template_rows, "doc long, template long"))
    recurring = (keys.groupBy("template").agg(F.count("*").alias("n"), F.min("doc").alias("keeper"))
                 .where(F.col("n") >= min_documents).drop("n"))
    dropped = (keys.join(recurring, "template").where("doc > keeper")
               .groupBy("doc").agg(F.collect_list("template").alias("_templates"))
               .withColumnRenamed("doc", "_doc"))
    joined = docs.join(dropped, docs[id_col].cast("long") == dropped["_doc"], "left").drop(dropped["_doc"])
    joined = joined.toDF(*map(str, range(len(joined.columns))))  # names may repeat
    schema = docs.withColumn("n_dropped", F.lit(0).cast("long")).schema
    at = docs.columns.index(text_col)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            counts = np.zeros(len(texts), dtype=np.int64)
            rows = np.flatnonzero(batch.column(len(batch.columns) - 1).is_valid())
            known = batch.column(len(batch.columns) - 1)
            for words in chunks(batch.column(at).take(pa.array(rows))):
                templates, owner, bounds = _templates(words)
                first = np.searchsorted(owner, np.arange(words.rows.stop - words.rows.start + 1))
                for k, row in enumerate(rows[words.rows]):
                    own = slice(first[k], first[k + 1])
                    gone = np.isin(templates[own], known[int(row)].values.to_numpy().view(np.uint64)).any(axis=1)
                    lines = zip(bounds[own.start:own.stop], bounds[own.start + 1:own.stop + 1])
                    left = [words.data[a:b].tobytes() for (a, b), lost in zip(lines, gone) if not lost]
                    texts[row] = b"".join(left).decode().removesuffix("\n" if gone[-1] else "")
                    counts[row] = gone.sum()
            columns = list(batch.columns[:-1])
            columns[at] = pa.array(texts, type=columns[at].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)], names=schema.names)

    return joined.mapInArrow(rewrite, schema)


def _templates(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per line its template hashes, its document within the chunk, and all lines' byte bounds.

    The first hash is of all tokens, the others each leave one field out; a hash that
    does not apply is 0.
    """
    breaks = np.flatnonzero(words.data == 10) + 1
    bounds = np.union1d(words.bounds, breaks)
    lines = bounds[:-1]
    owner = np.searchsorted(words.bounds, lines, side="right") - 1
    first = np.searchsorted(words.starts, bounds)
    n = np.diff(first)
    line_of = np.repeat(np.arange(len(lines)), n)
    place = np.arange(len(words.starts)) - first[line_of]
    digits = np.append(0, np.cumsum((words.data >= 48) & (words.data <= 57)))
    number = digits[words.ends] > digits[words.starts]
    wordy = np.append(0, np.cumsum(~number))
    n_words = wordy[first[1:]] - wordy[first[:-1]]
    numbered = (n_words >= NUMBERED) & (2 * n_words > n)
    tokens = np.where(number & numbered[line_of], _VARIABLE, words.hashes)
    codes = np.append(np.uint64(0), np.cumsum(mix(tokens ^ mix(place.astype(np.uint64) + np.uint64(1))), dtype=np.uint64))
    total = codes[first[1:]] - codes[first[:-1]] + mix(n.astype(np.uint64))
    rest = np.maximum(n - LEADING, 0)
    out = np.zeros((len(lines), FIELDS + 1), dtype=np.uint64)
    out[:, 0] = np.where(n > 0, mix(total), 0)
    for field in range(FIELDS):
        low = first[:-1] + np.minimum(n, LEADING) + rest * field // FIELDS
        high = first[:-1] + np.minimum(n, LEADING) + rest * (field + 1) // FIELDS
        fixed = n_words - (wordy[high] - wordy[low])
        varies = (fixed >= FIXED_WORDS) & (high > low) & (high - low <= FIELD_WORDS)
        out[:, field + 1] = np.where(varies, mix(total - (codes[high] - codes[low]) + np.uint64(field + 1)), 0)
    return out, owner, bounds


def _template_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each template once per document."""
    for batch in batches:
        ids = batch.column("doc").to_numpy()
        for words in chunks(batch.column("text")):
            templates, owner, _ = _templates(words)
            pairs = np.column_stack([np.repeat(owner, FIELDS + 1).astype(np.uint64), templates.reshape(-1)])
            pairs = pairs[pairs[:, 1] != 0]
            order = np.lexsort((pairs[:, 1], pairs[:, 0]))
            pairs = pairs[order]
            new = np.append(True, (pairs[1:] != pairs[:-1]).any(axis=1))[:len(pairs)]
            pairs = pairs[new]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[words.rows][pairs[:, 0].astype(np.int64)]), pa.array(pairs[:, 1].copy().view(np.int64))],
                names=["doc", "template"])


def documents_without_templates(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the corpus without recurring template lines."""
    return drop_template_lines(spark.read.parquet(f"{root}/documents.parquet"))
