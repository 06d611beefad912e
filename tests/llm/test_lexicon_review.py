"""Learned stems of the toxicity classifier and the documents they occur in. All texts are made up for the test."""

import pytest

from histoframe.llm import toxicity
from histoframe.llm.labelled import labelled_sample
from histoframe.llm.lexicon_review import lexicon_review


@pytest.fixture(scope="module")
def tables(spark):
    toxic = [(i, f"You grobnik{'s' * (i % 2)}, go away number{i} Grobnik zarpel") for i in range(12)]
    clean = [(i, f"The weather in town{i} is fine today, thank you") for i in range(12, 60)]
    odd = [(60, None), (61, ""), (62, "a GROBNIK zarp3l here, grobnik"), (62, "a GROBNIK zarp3l here, grobnik")]
    docs = spark.createDataFrame(toxic + clean + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 12)) for i in range(60)] + [(0, 0)], "doc_id long, toxic int")
    return docs, labels


def test_stems_with_their_documents(tables):
    rows = {(r.stem, r.doc_id): r for r in lexicon_review(*tables).collect()}
    assert rows["grobni*", 1].words == ["grobnik", "grobniks"]
    assert rows["grobnik", 0].occurrences == 2 and rows["grobnik", 0].toxic == 1
    assert rows["grobnik", 62].occurrences == 2 and rows["grobnik", 62].toxic is None
    assert rows["zarpel", 62].words == ["zarp3l"]
    stems = {stem for stem, _ in rows}
    assert stems == {stem for (stem, _), r in rows.items() if r.toxic == 1}
    assert not {60, 61} & {doc for _, doc in rows}


def test_struck_stems_change_no_others_and_are_ignored(tables):
    every = {tuple(map(str, r)) for r in lexicon_review(*tables).collect()}
    left = {tuple(map(str, r)) for r in lexicon_review(*tables, struck=["Grobnik"]).collect()}
    assert left == {r for r in every if r[0] != "grobnik"}
    marks = toxicity.fit_toxicity(*tables, struck=["GROBNIK"]).marks
    assert marks["grobnik"] == () and marks["zarpel"][0] > 0


def test_a_repeated_document_is_one_row_of_the_sample(spark, tables):
    docs = spark.range(5000).selectExpr("1L as doc_id", "'a b' as text").union(tables[0])
    assert labelled_sample(docs, tables[1], "toxic", 10).count() == 20


def test_without_labels_nothing_is_learned(tables):
    assert lexicon_review(tables[0], tables[1].limit(0)).collect() == []
