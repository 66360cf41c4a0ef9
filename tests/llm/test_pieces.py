"""Encoding and decoding against the library itself, on whole texts made up for the tests."""

import os
import random

import pytest

from stockwright.llm import pieces

SCHEMA = "doc_id long, text string, ids string, other long"


@pytest.fixture(scope="module")
def model():
    return pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))


def test_ids_equal_those_of_whole_texts(spark, model, monkeypatch):
    monkeypatch.setattr(pieces, "TABLE_CHARS", 2000)  # the table starts afresh several times
    draw = random.Random(5)
    texts = ["".join(draw.choices(" ▁ab\n\té漢🙂A1.,\x00　\xa0", k=draw.randrange(40))) for _ in range(3000)]
    texts += ["", " ", "   ", "▁", "a ", "<s> </s> <unk>", "word " * 50_000, "x" * 100_000, texts[0], texts[0]]
    rows = [(k, text, "x", None) for k, text in enumerate(texts)] + [(None, None, None, 1), (7, "again  and again", None, 2)]
    encoded = pieces.encode_documents(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = pieces.decode_documents(encoded).collect()
    want = [(r[0], model.encode(r[1] or ""), model.decode(model.encode(r[1] or ""))) for r in rows]
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(map(tuple, found), key=key) == sorted(want, key=key)


def test_no_documents(spark):
    encoded = pieces.encode_documents(spark.createDataFrame([], SCHEMA))
    assert encoded.count() == 0 and pieces.decode_documents(encoded).count() == 0


def test_digests_of_a_folder(spark, odd, model):
    import hashlib

    found = {r.doc_id: r for r in pieces.document_pieces(spark, odd).collect()}
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    for doc in docs[:200]:
        ids = model.encode(doc.text or "")
        row = found[doc.doc_id]
        if sum(d.doc_id == doc.doc_id for d in docs) == 1:
            assert row.n_tokens == len(ids)
            assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
            assert row.decoded_sha256 == hashlib.sha256(model.decode(ids).encode()).hexdigest()
