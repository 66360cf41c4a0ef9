"""Encoding texts into SentencePiece ids, and decoding them again.

No piece of a supported model goes on past a word into the white space after it.
So a text falls into marked words, each with the spaces before it, whose ids don't
depend on their neighbours. Every task keeps a table of the distinct marked words
it has met, segments each of them once, and joins their ids by position. No text
or table is shuffled, and a lost executor costs only its own tasks.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.words import slices

MODEL = "piece_bpe_32k.model"
MARK = "▁"
MARKED_WORD = re.compile(" +[^ ]*")
#: A task's table starts afresh beyond so many characters; words met again are then segmented again.
TABLE_CHARS = 4 << 20


@lru_cache(maxsize=2)
def load_model(path: str):
    """The SentencePiece model of a file; refuses one whose marked words can't be segmented apart."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    if any(MARK in model.id_to_piece(k).lstrip(MARK) for k in range(model.vocab_size())):
        raise ValueError(f"{path} has pieces that cross white space")
    if model.normalize(" ﬁ  A ") != f"{MARK * 2}ﬁ{MARK * 2}A{MARK}":
        raise ValueError(f"{path} rewrites texts before it segments them")
    return model


class WordTable:
    """The ids of each distinct marked word, as little-endian 32-bit numbers."""

    def __init__(self, model):
        self.model, self.ids, self.chars = model, {}, 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if self.chars > TABLE_CHARS:
            self.ids, self.chars = {}, 0
        # The mark itself reads as a space; the model puts one before each text.
        marked = [MARKED_WORD.findall(" " + text.replace(MARK, " ")) if text else [] for text in texts]
        new = list({word for words in marked for word in words} - self.ids.keys())
        for word, ids in zip(new, self.model.encode([word[1:] for word in new], num_threads=1)):
            # A single space alone stands for the mark before a text, which the model gives no empty text.
            self.ids[word] = np.array(ids if word != " " else [self.model.piece_to_id(MARK)], "<i4").tobytes()
        self.chars += sum(map(len, new))
        return [b"".join(map(self.ids.__getitem__, words)) for words in marked]


def _model_path(model: str | None) -> str:
    return model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """The SentencePiece ids of each whole text, without begin and end ids: doc_id, ids (array<int>).

    docs needs doc_id and text; other columns are left out. model is the path of a
    model file on each executor, by default piece_bpe_32k.model in the folder that
    TOKENIZER_DIR names. Null and empty texts have no ids; each repeated row has its
    own row. A task holds one text and its ids at a time, about 20 times the text's
    bytes, so texts of 100 MB need executors with 2 GB for each Python worker.
    """

    def encode(batches):
        table = WordTable(load_model(_model_path(model)))
        for part in slices(batches):
            ids = table.encode([text or "" for text in part.column("text").to_pylist()])
            offsets = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """The text that each row's ids stand for: doc_id, ids, text. Null ids count as none."""

    def decode(batches):
        own = load_model(_model_path(model))
        for batch in batches:
            texts = [own.decode(ids.values.to_numpy().tolist()) if ids.values else "" for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def document_pieces(spark, sf_dir: str) -> DataFrame:
    """How many ids each document has, with digests of the ids and of the text decoded from them."""
    decoded = decode_documents(encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
