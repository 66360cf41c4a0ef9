"""Removal of passages that occur more than once in a set of documents.

Two equal windows of 35 words can start at any two positions. Positions whose
number modulo 21 lies in a difference cover have the property that some shift of
at most 20 words takes both into the cover. So it is enough to hash 15-word
anchors at covered positions, 5 of every 21: equal windows share an anchor at the
same distance from their starts. Only windows around repeated anchors are then
hashed in full, and those found again elsewhere are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.words import Words, run_hashes, slices

WINDOW = 35
PERIOD = 21
#: Every number modulo 21 is a difference of two of these.
COVER = (3, 6, 7, 12, 14)
#: Hashes that one task receives.
BUCKET = 3_000_000
_ROW = "bucket long, owners binary, counts binary, hashes binary, places binary"
_NAMES = ["bucket", "owners", "counts", "hashes", "places"]


def _packets(bucket: np.ndarray, owners: np.ndarray, hashes: np.ndarray | None, places: np.ndarray):
    """One row for each bucket, with its hashes, their places and the documents they come from."""
    order = np.lexsort((places, owners, bucket))
    bucket, owners, places = bucket[order], owners[order], places[order].astype(np.uint32)
    hashes = None if hashes is None else hashes[order]
    edges = np.flatnonzero(np.diff(bucket)) + 1
    for low, high in zip([0, *edges], [*edges, len(bucket)]):
        if high > low:
            own = owners[low:high]
            starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            counts = np.diff(starts, append=high - low).astype(np.uint32)
            yield int(bucket[low]), own[starts].tobytes(), counts.tobytes(), None if hashes is None else hashes[low:high].tobytes(), places[low:high].tobytes()


def _columns(rows) -> list[pa.Array]:
    rows = list(rows)
    return [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.int64(), *[pa.binary()] * 4))]


def _joined(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _often(sorted_values: np.ndarray) -> np.ndarray:
    """For sorted values: whether each occurs more than once."""
    same = sorted_values[1:] == sorted_values[:-1]
    return np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(sorted_values) else np.zeros(0, bool)


def _repeated(texts: DataFrame, spans, buckets: int, kind: type) -> DataFrame:
    """Where the spans lie that occur at least twice: row, places.

    spans(slice) gives a hash, a text number and a place for each span. kind is
    the integer type in which hashes are compared: 32 bits save space, but let some
    different spans agree. Spans repeated within a slice are settled there and sent
    on once, so that no bucket gathers a common passage from every document.
    """

    def deal(batches):
        for part in slices(batches):
            hashes, owners, places = spans(part)
            if not len(hashes):
                continue
            owners = part.column("row").to_numpy()[owners]
            order = np.argsort(hashes, kind="stable")
            hashes, owners, places = hashes[order], owners[order], places[order]
            often = _often(hashes)
            seen = np.unique(hashes[often])
            # A span sent twice with no document counts as repeated wherever it is.
            single = [np.concatenate(x) for x in (
                (hashes[~often], seen, seen),
                (owners[~often], np.zeros(2 * len(seen), np.int64)),
                (places[~often], np.zeros(len(seen), np.int64), np.ones(len(seen), np.int64)),
            )]
            rows = [
                *_packets(single[0] % np.uint64(buckets), single[1], (single[0] // np.uint64(buckets)).astype(kind), single[2]),
                *_packets(owners[often].view(np.uint64) % np.uint64(buckets), owners[often], None, places[often]),
            ]
            yield pa.RecordBatch.from_arrays(_columns(rows), _NAMES)

    def match(table: pa.Table) -> pa.Table:
        is_open = pc.is_valid(table.column("hashes"))
        part = table.filter(is_open)
        hashes = _joined(part, "hashes", kind)
        order = np.argsort(hashes, kind="stable")
        often = order[_often(hashes[order])]
        done = table.filter(pc.invert(is_open))
        owners, places = [], []
        for rows, kept in ((part, often), (done, slice(None))):
            owners.append(np.repeat(_joined(rows, "owners", np.int64), _joined(rows, "counts", np.uint32))[kept])
            places.append(_joined(rows, "places", np.uint32)[kept])
        owners, places = np.concatenate(owners), np.concatenate(places)
        rows = _packets(owners.view(np.uint64) % np.uint64(buckets), owners, None, places)
        return pa.Table.from_arrays(_columns(rows), _NAMES)

    def gather(table: pa.Table) -> pa.Table:
        owners = np.repeat(_joined(table, "owners", np.int64), _joined(table, "counts", np.uint32))
        order = np.argsort(owners, kind="stable")
        owners, places = owners[order], _joined(table, "places", np.uint32)[order]
        starts = np.flatnonzero(np.concatenate([[True], owners[1:] != owners[:-1]]))
        return pa.table({"row": owners[starts], "places": pa.array([x.tobytes() for x in np.split(places, starts[1:])], pa.binary())})

    found = texts.mapInArrow(deal, _ROW).groupBy("bucket").applyInArrow(match, _ROW)
    return found.groupBy("bucket").applyInArrow(gather, "row long, places binary")


def _anchors(window: int):
    size = window - PERIOD + 1
    cover = np.zeros(PERIOD, bool)
    cover[list(COVER)] = True

    def spans(part: pa.RecordBatch):
        words = Words(part.column("text"))
        starts, texts = words.windows(size)
        places = starts - words.first[texts]
        kept = cover[places % PERIOD] & (words.counts[texts] >= window)
        starts = starts[kept]
        return run_hashes(words.hashes(), starts, starts + size), texts[kept], places[kept]

    return spans


def _places(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places found in each text, with the number of the text."""
    found = [np.frombuffer(x or b"", np.uint32) for x in column.to_pylist()]
    return np.concatenate([*found, np.zeros(0, np.uint32)]).astype(np.int64), np.repeat(np.arange(len(found)), [len(x) for x in found])


def _marked(words: Words, column: pa.Array, before: int, after: int) -> np.ndarray:
    """Which words lie from so many words before a place to so many after it, within its text."""
    places, texts = _places(column)
    places = places + words.first[texts]
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, np.maximum(places - before, words.first[texts]), 1)
    np.add.at(change, np.minimum(places + after, words.first[texts + 1]), -1)
    return np.cumsum(change)[:-1] > 0


def _around(window: int):
    def spans(part: pa.RecordBatch):
        words = Words(part.column("text"))
        starts, texts = words.windows(window)
        kept = _marked(words, part.column("places"), PERIOD - 1, 1)[starts]
        starts, texts = starts[kept], texts[kept]
        return run_hashes(words.hashes(), starts, starts + window), texts, starts - words.first[texts]

    return spans


def _cut(window: int, names: list[str]):
    """Drop the repeated windows from each text, with the white space behind each dropped word."""

    def cut(batches):
        for part in slices(batches):
            words = Words(part.column("text"))
            gone = _marked(words, part.column("places"), 0, window)
            total = np.concatenate([[0], np.cumsum(gone)])
            # A word's piece reaches to the next word of its text, or to the text's end.
            ends = np.append(words.starts[1:], len(words.data))
            last = words.first[1:][words.counts > 0] - 1
            ends[last] = words.offsets[1:][words.counts > 0]
            change = np.zeros(len(words.data) + 1, np.int64)
            np.add.at(change, words.starts[gone], 1)
            np.add.at(change, ends[gone], -1)
            inside = np.cumsum(change)[:-1] == 0
            offsets = np.concatenate([[0], np.cumsum(inside)])[words.offsets]
            text = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(words.data[inside].tobytes()))
            columns = {name: part.column(name) for name in names} | {
                "text": text.cast(pa.string()),
                "n_words": pa.array(words.counts),
                "n_removed": pa.array(total[words.first[1:]] - total[words.first[:-1]]),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return cut


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word that lies in a window of 35 words found anywhere else too.

    docs needs a text column; all other columns are kept as they are. Windows
    are judged on the texts as given, and every occurrence is removed, within one
    text too. text becomes what is left, with its own white space; n_words and
    n_removed count the words before and those removed. A null text counts as
    empty, and a row that occurs twice repeats all its windows.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    kept = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(None).cast("struct<x:int>")
    rows = docs.select(kept.alias("kept"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.select(F.xxhash64("kept", "text").alias("row"), "kept", "text")
    volume = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    buckets = volume // 25 // BUCKET + 1  # an anchor for about 25 bytes
    anchored = _repeated(rows.select("row", "text"), _anchors(window), buckets, np.uint32)
    # An anchor that agrees by chance only adds candidates; a window would take words that occur once.
    windows = _repeated(rows.join(anchored, "row").select("row", "text", "places"), _around(window), buckets, np.uint64)
    left = rows.join(windows, "row", "left").select("kept", "text", "places")
    schema = f"kept {left.schema['kept'].dataType.simpleString()}, text string, n_words long, n_removed long"
    cut = left.mapInArrow(_cut(window, ["kept"]), schema)
    return cut.select(*[F.col(f"kept.`{c}`") for c in others], "text", "n_words", "n_removed")


def repeated_passage_counts(spark, sf_dir: str) -> DataFrame:
    """How many words of each document are repeated passages, and a digest of the words left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    left = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(left, 256).alias("kept_sha256"))
