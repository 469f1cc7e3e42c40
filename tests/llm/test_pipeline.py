"""The corpus pipeline, stage by stage and as a whole, on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

# Extra columns bear names that the operators use themselves.
SCHEMA = "doc_id long, text string, n_chars int, kept string, `key` long, spans int"
WORDS = ["".join(random.Random(k).choices("aeioulnrst", k=3 + k % 7)) for k in range(400)] + ["the", "of", "and", "to"] * 25


def prose(seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=150))


@pytest.fixture(scope="module")
def docs(spark):
    copy, passage = prose(1), prose(2)
    texts = [(1, copy), (1, copy), (2, copy), (None, copy), (3, passage), (4, f"{prose(3)} {passage[:400]} {prose(4)}"), (5, None), (6, ""),
             (7, f"{prose(5)} password=hunter22 {prose(6)}"), (8, "$$ ## %% " * 60)]
    return spark.createDataFrame([(k, text, len(text or ""), None, 1, 2) for k, text in texts], SCHEMA)


def ids(rows) -> list:
    return sorted((row.doc_id for row in rows), key=lambda k: k or 0)


def test_quality_keeps_prose(spark, docs):
    assert ids(corpus_pipeline.keep_good(spark, docs, "").collect()) == [None, 1, 1, 2, 3, 4, 7]


def test_one_row_of_each_group_stays(spark, docs):
    found = corpus_pipeline.keep_one_of_each(spark, docs.where("length(text) > 0"), "").collect()
    assert ids(found) == [None, 3, 4, 7, 8]
    distinct = docs.where("doc_id in (2, 3)").union(docs.where("doc_id = 2").selectExpr("9L", "text", "n_chars", "kept", "`key`", "spans"))
    assert ids(corpus_pipeline.keep_one_of_each(spark, distinct, "").collect()) == [2, 3]


def test_repeated_text_goes_once(spark, docs):
    found = corpus_pipeline.cut_repeats(spark, docs.where("doc_id in (3, 4, 5)"), "")
    rows = {row.doc_id: row for row in found.collect()}
    assert rows[3].text == prose(2) and rows[5].text == ""
    assert rows[4].text.startswith(prose(3)) and rows[4].text.endswith(prose(4)) and prose(2)[:400] not in rows[4].text
    assert all(row.n_chars == len(row.text) and (row.key, row.spans) == (1, 2) for row in rows.values())


def test_secrets_are_hidden(spark, docs):
    rows = {row.doc_id: row.text for row in corpus_pipeline.hide_secrets(spark, docs.where("doc_id in (3, 5, 7)"), "").collect()}
    assert rows == {3: prose(2), 5: None, 7: f"{prose(5)} [secret] {prose(6)}"}


def test_stages_keep_the_columns_and_take_empty_tables(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs.limit(0), "")
        assert found.count() == 0
        assert name == "packing" or found.columns == docs.columns


def test_whole_run_packs_what_is_left(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert set(ids(pieces)) == {None, 3, 4, 7}
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)
