"""Packing tokenised documents into training sequences of fixed length.

Every task tokenises its documents and packs them as they come, so no token is
shuffled. A document goes where the sum of squares of the numbers of open
sequences, counted by the tokens they have left, becomes smallest. That keeps
many different gaps open, into which later documents fit exactly. A new sequence
is opened only if no open one has room.
"""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.words import slices

SEQUENCE = 2048
#: Ends each document.
END = 0
#: How byte-level BPE vocabularies of this kind split a text before merging.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@lru_cache(maxsize=2)
def _encoding(ranks: str):
    import tiktoken

    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    whole = f"{ranks.removesuffix('.tiktoken')}.json"
    added = {}
    if os.path.exists(whole):  # the tokenizer's own file names the tokens that stand beside the merged ones
        with open(whole, encoding="utf-8") as described:
            added = {token["content"]: token["id"] for token in json.load(described)["added_tokens"]}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens=added)


class Packer:
    """Open sequences by the tokens they have left."""

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.open = [[] for _ in range(size + 1)]
        self.counts = np.zeros(size + 1, np.int64)

    def place(self, length: int) -> tuple[int, int]:
        """Find a place for so many tokens: the sequence's id, and the tokens already in it."""
        # Moving a sequence from gap g to g - length changes the sum of squares by 2 (N[g-length] - N[g] + 1).
        after = 2 * self.counts[: self.size - length] + 1
        before = self.counts[length : self.size]
        change = np.where(before > 0, after - 2 * before + 1, 1 << 60)
        if len(change) and before[0]:
            change[0] = 1 - 2 * before[0]  # a full sequence is no longer open
        best = int(change.argmin()) if len(change) else 0
        if len(change) and change[best] < 1 << 60:
            gap = length + best
            sequence = self.open[gap].pop()
            self.counts[gap] -= 1
        else:
            gap, sequence, self.next_id = self.size, self.next_id, self.next_id + 1
        left = gap - length
        if left:
            self.open[left].append(sequence)
            self.counts[left] += 1
        return sequence, self.size - gap


def pack_documents(docs: DataFrame, ranks: str | None = None, size: int = SEQUENCE) -> DataFrame:
    """Tokenise whole documents and pack them into sequences of at most size tokens.

    docs needs doc_id and text; ranks is the path of a byte-level BPE rank file
    on each executor, by default byte_bpe_50k.tiktoken in the folder that
    TOKENIZER_DIR names. Tokens that a .json file of the same name adds, such as
    <|endoftext|>, are recognised in texts. A document's tokens end with id 0. Only documents longer
    than a sequence are cut: into full pieces, the first of which may be shorter.

    Returns one row for each piece: doc_id, piece (from 0), start (the document's
    tokens before it), length, ids (little-endian 32-bit numbers), sequence_id and
    offset (its place there). Null and empty texts are a single end token; a row
    that occurs twice is packed twice.
    """

    def pack(batches):
        encoding = _encoding(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        packer = Packer(size, TaskContext.get().partitionId() << 40)
        for part in slices(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), END).astype("<u4")
                cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)] if len(ids) > size else [0, len(ids)]
                rows += [(doc_id, k, low, high - low, ids[low:high].tobytes()) for k, (low, high) in enumerate(zip(cuts, cuts[1:]))]
            places = [None] * len(rows)
            for k in sorted(range(len(rows)), key=lambda k: -rows[k][3]):  # long ones first
                places[k] = packer.place(rows[k][3])
            columns = [*zip(*rows), *zip(*places)]
            kinds = [part.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(pack, f"doc_id {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long")


def packed_sequences(spark, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its tokens."""
    packed = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
