"""From raw documents to training tokens, one stored table per stage.

The stages drop documents of low quality, boilerplate lines, near-duplicates and
documents that repeat benchmark items, then encode what is left. Each takes
``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the corpus tables; all but
the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.llm import byte_pairs, decontamination, near_duplicates, quality, template_lines
from topuplens.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones among them, calls good."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, model, score_col="_quality").where("_quality >= 0.5").drop("_quality")


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines whose template recurs; ``n_chars`` follows the text.

    Documents that lose all their words this way, such as further copies of a text, are
    left out; those that had none before stay.
    """
    cleaned = template_lines.drop_template_lines(docs)
    emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    cleaned = cleaned.where(~emptied).drop("n_dropped")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each class of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text they decode to.

    The ids are stored in between: encoding and decoding in one pass would take two Python
    processes per core, each with its own tables of tokens and words.
    """
    ranks = byte_pairs.read_ranks()
    ids = materialize(byte_pairs.encode(docs.select("doc_id", "text"), ranks).drop("text"), "corpus-token-ids")
    coded = byte_pairs.decode(ids, ranks)
    return coded.select("doc_id", "tokens", F.size("tokens").alias("n_tokens"),
                        F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("quality", good_documents),
    ("template_lines", own_lines),
    ("near_duplicates", one_of_each_group),
    ("decontamination", unseen_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
