"""Stages of the corpus pipeline on small corpora."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import prose
from tests.test_plan_shapes import plan_of


def test_copies_emptied_by_line_removal_are_left_out(spark, make):
    copied = f"{prose(1, 30)}\n\n{prose(2, 30)}"
    texts = [*[copied] * 7, f"{prose(3, 30)}\n{prose(2, 30)}", prose(4, 30), None, "", " \n"]
    rows = {r.doc_id: r for r in corpus_pipeline.own_lines(spark, make(texts), "").collect()}
    assert {k: r.text for k, r in rows.items()} == {0: copied, 7: prose(3, 30), 8: prose(4, 30), 9: None, 10: "", 11: " \n"}
    assert rows[7].n_chars == len(prose(3, 30))


def test_tokens_take_one_python_process_per_core(spark, make, monkeypatch):
    ranks = {bytes([k]): k for k in range(256)}
    monkeypatch.setattr(corpus_pipeline.byte_pairs, "read_ranks", lambda: ranks)
    coded = corpus_pipeline.tokens(spark, make(["ab é", None]), "")
    assert plan_of(coded).count("\nArguments: add(") == 1
    assert [(r.doc_id, r.n_tokens, r.text) for r in coded.orderBy("doc_id").collect()] == [(0, 5, "ab é"), (1, 0, "")]
