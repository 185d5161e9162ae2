"""Columns of the documents that are named like those an operator adds for itself."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.llm.conftest import prose
from topuplens.llm import decontamination, near_duplicates, quality, template_lines


def test_clashing_columns_pass_through_or_are_replaced(spark, make):
    item = prose(90, 60)
    texts = [*(prose(k, 40) for k in range(30)), prose(3, 40), f"{prose(70, 20)} {item}"]
    names = ["_doc", "_templates", "_leaked", "_extra", "n_dropped", "quality_score"]
    docs = make(texts).withColumns({name: F.col("doc_id") + 1 for name in names})
    labels = spark.createDataFrame([(k, k % 2) for k in range(30)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    assert len(scored) == 32 and all(0 <= r.quality_score <= 1 and r._doc == r.doc_id + 1 for r in scored)
    lines = template_lines.drop_template_lines(docs).collect()
    assert len(lines) == 32 and all(r.n_dropped == 0 and r._doc == r.doc_id + 1 for r in lines)
    assert {r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()} == set(range(32)) - {30}
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == set(range(31))
