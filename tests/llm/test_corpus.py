"""Stages of the corpus pipeline on inputs with missing labels or ids."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None, "a", 10), (2, "12 !", None, "a", 4), (3, None, None, "a", 0)], SCHEMA)
    assert [tuple(r) for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [(1, "some words", None, "a", 10)]


def test_rows_without_or_with_shared_ids_stay(spark):
    texts = [(None, "alpha one two three four five"), (None, "beta six seven eight nine ten"), (7, "gamma red green blue grey pink"), (7, "delta up down left right back")]
    copies = [(9, "same old text in two places"), (8, "same old text in two places"), (None, "same old text in two places")]
    docs = spark.createDataFrame([(k, text, "en", "a", len(text)) for k, text in [*texts, *copies, copies[1]]], SCHEMA)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert len(kept) == 5 and set(kept) == {*texts, copies[1]}
