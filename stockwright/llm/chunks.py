"""Fingerprints of documents from content-defined chunks.

A gear hash of the last 32 bytes decides where a text is cut, so an edit moves
only the cuts next to it. Cuts are rarer before a chunk has its normal length and
more frequent after it, which keeps lengths close together. A fingerprint lists
the chunks' digests with their lengths; the share of one text's length whose
chunks the other has too measures how far it is contained in it.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.words import mix, run_hashes, slices

#: Bytes of a chunk: at least, normally and at most; the last one of a text may be shorter.
LEAST, NORMAL, MOST = 32, 64, 256
#: Bits of the hash that must be 0 for a cut before and after the normal length.
RARE, OFTEN = np.uint32(0b1111111 << 25), np.uint32(0b11111 << 27)
#: Bytes of text for each task that compares neighbours.
RANGE = 24 << 20
_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_VALUES = mix(np.arange(257, 513, dtype=np.uint64))


def _cuts(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the chunks of each text end, and how many chunks each text has."""
    gear = _GEAR[data]
    for step in (1, 2, 4, 8, 16):  # after each step a hash covers twice as many bytes
        gear[step:] += gear[:-step] << np.uint32(step)
    rare, often = [np.append(np.flatnonzero((gear & mask) == 0) + 1, len(data) + MOST).tolist() for mask in (RARE, OFTEN)]
    cuts, counts, start = [], [], 0
    for end in ends.tolist():
        before = len(cuts)
        while end - start > LEAST:
            cut = rare[bisect_left(rare, start + LEAST)]
            if cut >= start + NORMAL:
                cut = often[bisect_left(often, start + NORMAL)]
            start = min(cut, start + MOST, end)
            cuts.append(start)
        if start < end:
            cuts.append(end)
        start = end
        counts.append(len(cuts) - before)
    return np.array(cuts, np.int64), np.array(counts, np.int64)


def fingerprints(texts: list[bytes]) -> list[np.ndarray]:
    """For each text its distinct chunks, as sorted numbers of 48 bits of digest and 16 of length."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    cuts, counts = _cuts(data, np.cumsum([len(t) for t in texts], dtype=np.int64))
    starts = np.concatenate([[0], cuts[:-1]]).astype(np.int64) if len(cuts) else cuts
    digests = run_hashes(_VALUES[data], starts, cuts) & ~np.uint64(0xFFFF) | (cuts - starts).astype(np.uint64)
    return [np.unique(x) for x in np.split(digests, np.cumsum(counts)[:-1])] if len(texts) else []


def containment(own: np.ndarray, other: np.ndarray) -> float:
    """The share of a text's distinct chunks, by length, that the other text has too; two empty texts are alike."""
    if not len(own) or not len(other):
        return float(len(own) == len(other))
    lengths = (own & np.uint64(0xFFFF)).astype(np.int64)
    place = np.minimum(np.searchsorted(other, own), len(other) - 1)
    return float(lengths[other[place] == own].sum() / lengths.sum())


def _written(chunks: np.ndarray) -> str:
    return chunks.astype(">u8").tobytes().hex()


def _in_ranges(docs: DataFrame) -> DataFrame:
    """Deal documents out by ranges of doc_id; each range also gets the first document of the next one, marked as next.

    The bounds are approximate quantiles of the ids, looked up in two steps. They
    and the first id of each range are all that reaches the driver.
    """
    stats = docs.agg(F.sum(F.octet_length("text")), F.count("doc_id"))
    volume = stats.first()[0] or 0
    parts = int(volume // RANGE) + 1
    bounds = docs.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 100 * parts)).first()[0] if parts > 1 else []
    bounds = sorted(set(bounds or []))
    width = max(1, int(len(bounds) ** 0.5))
    groups = [bounds[k : k + width] for k in range(0, len(bounds), width)]
    part = F.lit(0)
    if groups:
        below = lambda bound: bound <= F.col("doc_id")
        group = F.size(F.filter(F.lit([g[0] for g in groups]), below))
        within = F.size(F.filter(F.element_at(F.array(*[F.lit(g) for g in groups]), F.greatest(group, F.lit(1))), below))
        part = F.when(group > 0, (group - 1) * width + within).otherwise(0)
    placed = docs.withColumn("part", F.coalesce(part, F.lit(0)))
    firsts = sorted((r.part, r.has_null, r.first) for r in placed.groupBy("part").agg(F.min("doc_id").alias("first"), F.max(F.col("doc_id").isNull()).alias("has_null")).collect())
    if not firsts:
        return placed.withColumn("next", F.lit(False))
    before = [(None if has_null else first, firsts[k - 1][0]) for k, (_, has_null, first) in enumerate(firsts)]
    heads = docs.sparkSession.createDataFrame(before, "head long, before int")
    placed = placed.join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("head")), "left")
    here = F.struct("part", F.lit(False).alias("next"))
    there = F.struct(F.col("before").alias("part"), F.lit(True).alias("next"))
    copies = F.when(F.col("before").isNull(), F.array(here)).otherwise(F.array(here, there))
    dealt = placed.select("doc_id", "text", F.explode(copies).alias("to")).select("doc_id", "text", "to.*")
    return dealt.repartitionById(parts, F.col("part").cast("int")).sortWithinPartitions("part", "next", "doc_id", "text")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited form of it, and compare both with it and with the next document.

    docs needs doc_id and text. In the edited text the last half of the characters
    is replaced by as many from the start of the next document, in order of
    doc_id; the first follows the last. Null texts count as empty, null ids come
    first, and rows with equal ids follow each other in order of their texts.

    Returns doc_id, n_chars, edited_sha256, fingerprint and edited_fingerprint (16
    hex digits for each distinct chunk: 12 of its digest, 4 of its length in
    bytes), near_edited and near_next (how much of the document the edited text
    and the next document contain, from 0 to 1).
    """

    def describe(batches):
        held = None
        for part in slices(batches):
            rows = list(zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "next"))))
            rows = ([held] if held else []) + rows
            held = rows[-1]
            prints = fingerprints([text.encode() for _, text, _ in rows])
            kept = [k for k, row in enumerate(rows[:-1]) if not row[2]]
            edited = []
            for k in kept:
                half = len(rows[k][1]) // 2
                edited.append((rows[k][1][: len(rows[k][1]) - half] + rows[k + 1][1][:half]).encode())
            edited_prints = fingerprints(edited)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([rows[k][0] for k in kept], pa.int64()),
                "n_chars": pa.array([len(rows[k][1]) for k in kept], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(text).hexdigest() for text in edited], pa.string()),
                "fingerprint": pa.array([_written(prints[k]) for k in kept], pa.string()),
                "edited_fingerprint": pa.array([_written(x) for x in edited_prints], pa.string()),
                "near_edited": pa.array([containment(prints[k], x) for k, x in zip(kept, edited_prints)], pa.float64()),
                "near_next": pa.array([containment(prints[k], prints[k + 1]) for k in kept], pa.float64()),
            })

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return _in_ranges(texts).select("doc_id", "text", "next").mapInArrow(
        describe,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def document_fingerprints(spark, sf_dir: str) -> DataFrame:
    """Fingerprints of each document and of its edited form."""
    return fingerprint_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
