"""Groups of documents whose word shingles overlap by a Jaccard similarity of 0.8 or more.

The join is exact. A document can only be linked if most of its shingles occur
elsewhere, so a first pass counts, for each document, how many do, and drops the
rest. The others are indexed by prefixes: with shingles ordered from rare to
frequent, two linked documents share one within their first n - 0.8 n + 1. A rare
shingle is a key by itself. If the first one shared is frequent, so are the others;
then a prefix longer by g holds g + 1 of them, and of g groups of shingles one holds
two. So frequent shingles are keys in pairs within their group, about as many as
shingles. Documents with a common key are candidates if short sketches of their sets
allow the similarity. Candidates form clusters, which are compared in full, in
blocks if they are large.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.graphs import components, saved
from stockwright.llm.words import distinct_runs, mix, slices

WORDS = 5
PERCENT = 80
#: Shingles of more documents than this count as frequent.
FREQUENT = 16
#: Shingles that one task receives: when counting, and when comparing a cluster.
BUCKET, BLOCK = 4_000_000, 1_500_000
#: Shingles of neighbouring sets that are rated together.
SLICE = 500_000
#: Sets of a key that meet in one task, and the most bits of a sketch; a longer set gets a coarser one.
MEMBERS, SKETCH = 10_000, 1 << 14


def _needed(sizes):
    """The least number of common shingles that a set of this size has with one it is linked to."""
    return -(-PERCENT * sizes // 100)


def _sets(batches, size: int):
    """For each slice of texts: its doc_ids, distinct shingles, their bounds, and an id that equal sets share."""
    for part in slices(batches):
        runs, first = distinct_runs(part.column("text"), size)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(runs), dtype=np.uint64)])
        yield part.column("doc_id"), runs, first, mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _owned(owners: np.ndarray, runs: np.ndarray, buckets: int):
    """Deal (set, shingle) pairs out to buckets: one row for each bucket, with each set's id and number of shingles."""
    place = runs % np.uint64(buckets)
    order = np.lexsort((owners, place)) if len(runs) else np.zeros(0, int)
    place, owners, runs = place[order], owners[order], (runs[order] // np.uint64(buckets)).astype(np.uint32)
    edges = np.flatnonzero(np.diff(place)) + 1
    for low, high in zip([0, *edges], [*edges, len(runs)]):
        if high > low:
            own = owners[low:high]
            starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            counts = np.diff(starts, append=high - low).astype(np.uint32)
            yield int(place[low]), own[starts].tobytes(), counts.tobytes(), runs[low:high].tobytes()


_PACKET = "bucket long, owners binary, counts binary, runs binary"


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (set, shingle) pairs of a bucket, ordered by shingle."""
    joined = [np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (("owners", np.int64), ("counts", np.uint32), ("runs", np.uint32))]
    owners, runs = np.repeat(joined[0], joined[1]), joined[2]
    order = np.lexsort((owners, runs))
    owners, runs = owners[order], runs[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owners[1:] != owners[:-1])
    return owners[new], runs[new]


def _frequencies(runs: np.ndarray) -> np.ndarray:
    """For sorted values: how often each occurs."""
    starts = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]])) if len(runs) else np.zeros(0, int)
    counts = np.diff(starts, append=len(runs))
    return np.repeat(counts, counts)


def _shared_counts(docs: DataFrame, size: int, buckets: int) -> DataFrame:
    """How many shingles of each set occur in another set: set_id, shared.

    Shingles that several sets of a slice hold are settled there and sent on
    once, with an owner of their own, so that no bucket gathers a common line
    from every document.
    """

    def deal(batches):
        for _, runs, first, ids in _sets(batches, size):
            owners = np.repeat(ids, np.diff(first))
            order = np.lexsort((owners, runs))
            owners, runs = owners[order], runs[order]
            new = np.ones(len(runs), bool)
            new[1:] = (runs[1:] != runs[:-1]) | (owners[1:] != owners[:-1])
            owners, runs = owners[new], runs[new]
            common = _frequencies(runs) > 1
            settled, counts = np.unique(owners[common], return_counts=True)
            seen = np.unique(runs[common])
            # Two owners that are no sets make a shingle count as shared wherever it is.
            owners = np.concatenate([owners[~common], np.zeros(len(seen), np.int64), np.ones(len(seen), np.int64)])
            rows = list(_owned(owners, np.concatenate([runs[~common], seen, seen]), buckets))
            rows.append((int(mix(ids[:1].view(np.uint64))[0] % np.uint64(buckets)), settled.tobytes(), counts.astype(np.uint32).tobytes(), None))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), *[pa.binary()] * 3))], ["bucket", "owners", "counts", "runs"])

    def count(table: pa.Table) -> pa.Table:
        open_ = pa.compute.is_valid(table.column("runs"))
        owners, runs = _unpack(table.filter(open_))
        ids = [owners[_frequencies(runs) > 1]]
        weights = [np.ones(len(ids[0]), np.int64)]
        done = table.filter(pa.compute.invert(open_))
        ids.append(np.frombuffer(b"".join(done.column("owners").to_pylist()), np.int64))
        weights.append(np.frombuffer(b"".join(done.column("counts").to_pylist()), np.uint32).astype(np.int64))
        ids, where = np.unique(np.concatenate(ids), return_inverse=True)
        shared = np.bincount(where, np.concatenate(weights), len(ids)).astype(np.uint32)
        home = ids.view(np.uint64) % np.uint64(buckets)
        order = np.argsort(home, kind="stable")
        ids, shared, home = ids[order], shared[order], home[order]
        starts = np.flatnonzero(np.concatenate([[True], home[1:] != home[:-1]])) if len(home) else np.zeros(0, int)
        parts = [[x.tobytes() for x in np.split(column, starts[1:])][: len(starts)] for column in (ids, shared)]
        return pa.table({"bucket": home[starts].astype(np.int64), "owners": pa.array(parts[0], pa.binary()), "counts": pa.array(parts[1], pa.binary())})

    def total(table: pa.Table) -> pa.Table:
        owners, counts = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (("owners", np.int64), ("counts", np.uint32)))
        ids, where = np.unique(owners, return_inverse=True)
        return pa.table({"set_id": ids, "shared": np.bincount(where, counts, len(ids)).astype(np.int64)})

    packets = docs.select("doc_id", "text").mapInArrow(deal, _PACKET)
    counted = packets.groupBy("bucket").applyInArrow(count, "bucket long, owners binary, counts binary")
    return counted.groupBy("bucket").applyInArrow(total, "set_id long, shared long")


def _slices(batches):
    """Mark sets that lie next to each other as a slice of about SLICE shingles, named for its first set."""
    for batch in batches:
        ids = batch.column("set_id").to_numpy()
        slice_ = np.cumsum(batch.column("n").to_numpy()) // SLICE
        _, first, own = np.unique(slice_, return_index=True, return_inverse=True)
        yield pa.RecordBatch.from_arrays([pa.array(ids[first][own]), *batch.columns], ["slice", *batch.schema.names])


def _values(runs: list[np.ndarray], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a slice's sets by bucket, and how many of the sets have each."""
    values, counts = np.unique(np.concatenate(runs), return_counts=True)
    order = np.argsort(values % np.uint64(buckets), kind="stable")
    return values[order], counts[order]


def _size_classes(n: int) -> set[int]:
    """Bit lengths of the sizes in which a set meets those it is linked to. Two linked sets have at least one in common."""
    return {n.bit_length(), int(_needed(n)).bit_length()}


def _index_keys(rated: np.ndarray) -> np.ndarray:
    """The index keys of a set whose shingles are sorted from rare to frequent; the low 6 bits hold the size class."""
    n = len(rated)
    frequent = rated >> np.uint64(48) > FREQUENT
    reach = n - int(_needed(n)) + 1
    keys = []
    for size in _size_classes(n):
        # Linked sets share one shingle more than there are groups here, so two of those fall into one group.
        groups = max((1 << size - 1) // 5, 1)
        own = [rated[:reach] if n == 1 else rated[:reach][~frequent[:reach]]]
        common = rated[: reach + groups][frequent[: reach + groups]]
        group = mix(common) % np.uint64(groups)
        order = np.argsort(group, kind="stable")
        common, group = common[order], group[order]
        for step in range(1, len(common)):
            together = group[step:] == group[:-step]
            if not together.any():
                break
            own.append(mix(common[:-step][together]) + common[step:][together])
        keys.append(mix(np.concatenate(own) + np.uint64(size)) & ~np.uint64(63) | np.uint64(size))
    return np.unique(np.concatenate(keys)).view(np.int64)


def _keys(sets: DataFrame, buckets: int) -> DataFrame:
    """The index keys of each set: set_id, key.

    A slice asks for the frequency of each of its shingles once, so that a
    bucket gets a common one from every slice, not from every set.
    """

    def ask(batches):
        held, runs = None, []
        for batch in batches:
            for slice_, own in zip(batch.column("slice").to_pylist(), batch.column("runs").to_pylist()):
                if slice_ != held and runs:
                    yield asked(held, runs)
                    runs = []
                held = slice_
                runs.append(np.frombuffer(own, np.uint64))
        if runs:
            yield asked(held, runs)

    def asked(slice_, runs):
        values, counts = _values(runs, buckets)
        place = values % np.uint64(buckets)
        starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        parts = [[x.tobytes() for x in np.split(column, starts[1:])] for column in ((values // np.uint64(buckets)).astype(np.uint32), counts.astype(np.uint32))]
        return pa.RecordBatch.from_pydict({
            "bucket": place[starts].astype(np.int64), "slice": np.full(len(starts), slice_, np.int64),
            "runs": pa.array(parts[0], pa.binary()), "counts": pa.array(parts[1], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        runs, counts = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint32) for c in ("runs", "counts"))
        _, where = np.unique(runs, return_inverse=True)
        found = np.minimum(np.bincount(where, counts), (1 << 16) - 1).astype(np.uint16)[where]
        ends = np.cumsum(pa.compute.binary_length(table.column("runs")).to_numpy() // 4)
        parts = pa.array([x.tobytes() for x in np.split(found, ends[:-1])], pa.binary())
        return pa.table({"slice": table.column("slice"), "bucket": table.column("bucket"), "found": parts})

    def index(own: pa.Table, answers: pa.Table) -> pa.Table:
        runs = [np.frombuffer(x, np.uint64) for x in own.column("runs").to_pylist()]
        values, _ = _values(runs, buckets)
        found = np.frombuffer(b"".join(answers.sort_by("bucket").column("found").to_pylist()), np.uint16)
        order = np.argsort(values)
        values, found = values[order], found[order].astype(np.uint64) << np.uint64(48)
        keys = [_index_keys(np.sort(found[np.searchsorted(values, x)] | mix(x) >> np.uint64(16))) for x in runs]
        return pa.table({"set_id": np.repeat(own.column("set_id").to_numpy(), [len(x) for x in keys]), "key": np.concatenate(keys)})

    asks = sets.select("slice", "runs").mapInArrow(ask, "bucket long, slice long, runs binary, counts binary")
    answers = asks.groupBy("bucket").applyInArrow(answer, "slice long, bucket long, found binary")
    return sets.select("slice", "set_id", "runs").groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(index, "set_id long, key long")


def _sketches(batches):
    """For each set and size class one bit for each place that an odd number of its shingles fall on."""
    for batch in batches:
        rows = []
        for set_id, n, runs in zip(*(batch.column(c).to_pylist() for c in ("set_id", "n", "runs"))):
            places = mix(np.frombuffer(runs, np.uint64))
            for size in _size_classes(n):
                width = min(max(1 << size, 64), SKETCH)
                odd = np.bincount((places % np.uint64(width)).astype(np.int64), minlength=width) & 1
                rows.append((set_id, size, n, np.packbits(odd.astype(bool)).tobytes()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["set_id", "size", "n", "sketch"])


def _candidates(table: pa.Table) -> pa.Table:
    """Connect the sets of each key whose sketches allow a link.

    Sketches differ in no more bits than sets differ in shingles, so no link is lost.
    """
    ids, sizes, group = (table.column(c).to_numpy() for c in ("set_id", "n", "group"))
    sketches = table.column("sketch").to_pylist()
    order = np.argsort(group, kind="stable")
    links = []
    for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        bits = np.frombuffer(b"".join([sketches[k] for k in rows]), np.uint64).reshape(len(rows), -1)
        own, labels = sizes[rows], np.arange(len(rows))
        for k in range(len(rows) - 1):
            rest = np.flatnonzero(labels[k + 1 :] != labels[k]) + k + 1
            apart = np.bitwise_count(bits[rest] ^ bits[k]).sum(1, dtype=np.int64)
            near = ((100 + PERCENT) * apart <= (100 - PERCENT) * (own[rest] + own[k])) & (
                100 * np.minimum(own[rest], own[k]) >= PERCENT * np.maximum(own[rest], own[k])
            )
            if near.any():
                labels[np.isin(labels, labels[rest[near]])] = labels[k]
                if (labels == labels[0]).all():
                    break
        linked = labels != np.arange(len(rows))
        links.append((ids[rows[linked]], ids[rows[labels[linked]]]))
    a, b = (np.concatenate(x) for x in zip(*links))
    return pa.table({"a": a, "b": b})


def _candidate_links(sets: DataFrame, keys: DataFrame, buckets: int) -> DataFrame:
    """Links between sets that share a key and may be similar enough: a, b. Sets that are linked are connected through them.

    Of keys that the same sets have, one is used. The sets of a frequent key are
    split into blocks, and each two blocks meet in one task.
    """
    used = keys.groupBy("key").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("set_id")).alias("same")).where("members > 1")
    used = used.groupBy("members", "same").agg(F.min("key").alias("key"))
    blocks = F.ceil(F.col("members") / MEMBERS)
    met = keys.join(used, "key").select("set_id", "key", F.expr("cast(key & 63 as long)").alias("size"), blocks.alias("blocks"))
    met = met.join(sets.mapInArrow(_sketches, "set_id long, size long, n long, sketch binary"), ["set_id", "size"])
    met = met.withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumn("group", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
    met = met.select("set_id", "n", "sketch", "group", F.pmod("group", F.lit(buckets)).alias("bucket"))
    return met.groupBy("bucket").applyInArrow(_candidates, "a long, b long")


def _compare(table: pa.Table) -> pa.Table:
    """Compare all sets of a cluster, or of two blocks of one; link each to the first of those it is connected with."""
    ids = table.column("set_id").to_numpy()
    runs = [np.frombuffer(x, np.uint64) for x in table.column("runs").to_pylist()]
    order = np.argsort([len(x) for x in runs], kind="stable")
    ids, runs = ids[order], [runs[k] for k in order]
    sizes = np.array([len(x) for x in runs])
    owners = np.repeat(np.arange(len(ids)), sizes)
    _, tokens, counts = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    tokens = np.argsort(np.argsort(counts, kind="stable"))[tokens]  # rare ones first
    order = np.lexsort((tokens, owners))
    tokens, first = tokens[order], np.concatenate([[0], np.cumsum(sizes)])
    early = np.arange(len(tokens)) - first[owners] <= (sizes - _needed(sizes))[owners]

    def posted(kept):
        by_token = np.argsort(tokens[kept], kind="stable")
        return owners[kept][by_token], np.searchsorted(tokens[kept][by_token], np.arange(len(counts) + 1))

    (near, near_at), (full, full_at) = posted(early), posted(slice(None))
    labels = np.arange(len(ids))
    for k in range(len(ids)):
        own = tokens[first[k] : first[k + 1]]
        met = np.unique(np.concatenate([near[near_at[t] : near_at[t + 1]] for t in own[: sizes[k] - _needed(sizes[k]) + 1]]))
        met = met[(met > k) & (labels[met] != labels[k])]
        if len(met):
            common = np.bincount(np.concatenate([full[full_at[t] : full_at[t + 1]] for t in own]), minlength=len(ids))[met]
            found = np.unique(labels[met[100 * common >= PERCENT * (sizes[k] + sizes[met] - common)]])
            if len(found):
                labels[np.isin(labels, found)] = labels[k]
    linked = labels != np.arange(len(ids))
    return pa.table({"a": ids[linked], "b": ids[labels[linked]]})


def _distinct_sets(docs: DataFrame, size: int) -> DataFrame:
    """Each different set of shingles once: slice, set_id, n, runs."""

    def collect(batches):
        for _, runs, first, sets in _sets(batches, size):
            parts = pa.array([runs[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(sets), pa.array(np.diff(first)), parts], ["set_id", "n", "runs"])

    sets = docs.mapInArrow(collect, "set_id long, n long, runs binary").dropDuplicates(["set_id"])
    return sets.mapInArrow(_slices, "slice long, set_id long, n long, runs binary")


def similar_groups(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Put each document in a group with all it is linked to, directly or through others.

    docs needs doc_id and text. Two documents are linked if their sets of distinct
    shingles of so many words have a Jaccard similarity of at least 0.8. Letters
    A-Z count as a-z. A text with fewer words is one shingle; an empty or null
    text has none and stays alone. Returns doc_id, n_shingles and component_id,
    the smallest doc_id of the group. A repeated row is returned as often as it
    occurs; rows with a null doc_id are their own group, with a null
    component_id, unless a row with an id has a linked text.
    """

    def describe(batches):
        for ids, _, first, sets in _sets(batches, words):
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(first)), pa.array(sets)], ["doc_id", "n_shingles", "set_id"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    each = saved(docs.mapInArrow(describe, "doc_id long, n_shingles long, set_id long"))
    total = each.agg(F.sum("n_shingles")).first()[0] or 0
    classes = each.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    shared = _shared_counts(docs, words, total // BUCKET + 1)
    chosen = classes.join(shared, "set_id").where(f"100 * shared >= {PERCENT} * n").select("doc_id")
    sets = saved(_distinct_sets(docs.join(chosen, "doc_id", "left_semi"), words))
    left = sets.agg(F.sum("n")).first()[0] or 0
    keys = _keys(sets, left // BUCKET + 1)
    clusters = components(_candidate_links(sets, keys, left // SLICE + 1))
    clusters = clusters.unionByName(clusters.select(F.col("component").alias("node"), "component").distinct())
    members = sets.join(clusters, F.col("set_id") == F.col("node"))
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK).alias("blocks"))
    # A block meets each other block of its cluster in one task.
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = members.join(blocks, "component").withColumn("own", own).withColumn("other", other)
    dealt = dealt.select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_id", "runs")
    links = dealt.groupBy("component", "i", "j").applyInArrow(lambda table: _compare(table.select(["set_id", "runs"])), "a long, b long")
    linked = components(links)
    grouped = each.join(linked, each.set_id == linked.node, "left")
    grouped = grouped.select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("group"))
    least = grouped.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")
    )


def near_copy_groups(spark, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
