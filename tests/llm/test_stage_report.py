"""What the stages of a corpus pipeline drop, against counts made by hand."""

from histoframe.llm.stage_report import stage_report

COLUMNS = "doc_id long, source string, lang string, text string"


def test_counts_per_stage_source_and_language(spark):
    rows = [(1, "web", "en", "a b c"), (2, "web", "en", "d  e"), (3, "web", None, None), (4, None, "de", "x\ny z")]
    docs = spark.createDataFrame(rows, COLUMNS)
    cut = spark.createDataFrame([(1, "web", "en", "a b"), (1, "web", "en", "a b"), (4, None, "de", "x\ny z")], COLUMNS)
    encoded = spark.createDataFrame([(1, [5]), (1, [5])], "doc_id long, pieces array<int>")
    found = {(r.stage, r.source, r.lang): tuple(r)[4:] for r in stage_report(docs, [("cut", cut), ("encode", encoded)]).collect()}
    assert found == {
        (1, "web", "en"): (2, 1, 5, 3, 0.5), (1, "web", None): (1, 1, 0, 0, 1.0), (1, None, "de"): (1, 0, 3, 0, 0.0),
        (2, "web", "en"): (1, 0, 2, 0, 0.0), (2, "web", None): (0, 0, 0, 0, None), (2, None, "de"): (1, 1, 3, 3, 1.0)}


def test_repeated_rows_missing_ids_and_extra_columns(spark):
    rows = [(1, "web", "en", "a b"), (1, "web", "en", "a b"), (1, "web", "en", "c"),
            (None, "web", "en", "d"), (None, "web", "en", "e f"), (None, "web", "en", "d")]
    docs = spark.createDataFrame([(*r, 7, 8) for r in rows], COLUMNS + ", words int, level int")
    row, = stage_report(docs, [("all", docs)]).collect()
    assert (row.documents_in, row.documents_dropped, row.words_in, row.words_dropped) == (3, 0, 6, 0)


def test_an_empty_corpus_has_no_rows(spark):
    docs = spark.createDataFrame([], COLUMNS)
    assert stage_report(docs, [("all", docs)]).collect() == []
