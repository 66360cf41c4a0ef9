"""Mixing documents of several sources to target weights.

Each source is cut into blocks by a hash of its documents, so the order of the
blocks is a random permutation of the source. A target is met by whole passes
over a source and then by its first blocks; within the last block, single
documents complete it. A splitting tree deals the blocks out to output shards:
each node draws, from the multivariate hypergeometric distribution, how many
blocks of each source go left. Every shard so gets exact, disjoint quotas in random
proportions close to those of the mix, and is shuffled by itself.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.llm.graphs import saved

#: Blocks of each source, and passes over a source at most.
BLOCKS, PASSES = 256, 2
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: list[int], weights: list[float], total: float, passes: int = PASSES) -> list[float]:
    """Share total among sources by weight; none gets more than so many times its size, and the rest share the excess."""
    result = [0.0] * len(sizes)
    open_ = [k for k, size in enumerate(sizes) if size > 0 and weights[k] > 0]
    left = min(total, passes * sum(sizes[k] for k in open_))
    while open_:
        share = left / sum(weights[k] for k in open_)
        full = [k for k in open_ if share * weights[k] >= passes * sizes[k]]
        for k in full or open_:
            result[k] = float(passes * sizes[k]) if full else share * weights[k]
        if not full:
            break
        left -= sum(result[k] for k in full)
        open_ = [k for k in open_ if k not in full]
    return result


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """How many blocks of each source each shard gets: one row for each shard; columns add up to the quotas."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    drawn = int(quotas.sum()) * left // shards
    random = np.random.default_rng([seed, shards, int(quotas.sum())])
    taken = random.multivariate_hypergeometric(quotas, drawn, method="marginals") if drawn else np.zeros_like(quotas)
    return np.concatenate([split_quotas(taken, left, 2 * seed + 1), split_quotas(quotas - taken, shards - left, 2 * seed + 2)])


def _order(seed: int):
    """A document's place in the random order of its source: 0 to 2^40 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 24)


def _key():
    """A source's name as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def _complete(missing: int, free: list[tuple[int, int]]) -> list[int]:
    """Choose documents (size, place) whose sizes add up to about the missing words: the largest that fit, in turn."""
    chosen = []
    for size, place in sorted(free, reverse=True):
        if 0 < size <= missing:
            chosen.append(place)
            missing -= size
    spare = [(abs(size - missing), place) for size, place in free if size and place not in chosen]
    return chosen + [place for gap, place in sorted(spare)[:1] if gap < missing]


def _last_documents(sizes: DataFrame, cut: DataFrame) -> dict[str, tuple[int | None, list[int]]]:
    """For each source whose last block is drawn in part: up to where it is drawn, and the documents that complete the target.

    cut has key, block, missing (the words still to take from that block on) and
    step, the part of the order that holds about 64 documents. Those behind the
    last one drawn are the choice for the completion, so the driver gets about
    64 rows for each source.
    """
    rows = sizes.join(F.broadcast(cut), "key")
    running = Window.partitionBy("key").orderBy("place")
    inside = rows.where("in_block = block").withColumn("so_far", F.sum("size").over(running)).where("so_far <= missing")
    until = saved(inside.groupBy("key").agg(F.max("place").alias("until"), F.max("so_far").alias("got")))
    start = F.coalesce("until", F.shiftleft(F.col("block").cast("long"), 32) - 1)
    next_ = rows.join(F.broadcast(until), "key", "left").where((F.col("place") > start) & (F.col("place") <= start + F.col("step")))
    free = defaultdict(list)
    for r in next_.select("key", "size", "place").distinct().collect():
        free[r.key].append((r["size"], r.place))
    drawn = {r.key: r for r in until.collect()}
    result = {}
    for r in cut.collect():
        done = drawn.get(r.key)
        result[r.key] = done and done.until, _complete(r.missing - (done.got if done else 0), free[r.key])
    return result


def mix_sources(docs: DataFrame, weights: list[float] | dict, volume: float = 1.5, shards: int = 64, seed: int = 17) -> DataFrame:
    """Decide how often each document is in the mix, and in which shards.

    docs needs doc_id, text and source; a size is a number of words. weights
    names a weight for each source, or lists some that the sources take in turn,
    in order of their names, a null source last. The sources share volume times
    the size of all documents by weight, but none more than twice its own size.

    Returns the columns of docs and size, source_size, target (of the source), and
    shards: the shard of each copy, so that an empty array means left out. The same
    rows give the same mix. Equal rows are taken together, and so are those of a
    source with a null doc_id. Null and empty texts have size 0; they go with
    their block. Totals for each source go through the driver: one row each and
    256 blocks, a bound that the list of weighted sources sets.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = saved(docs.select("doc_id", "source", _key().alias("key"), size.alias("size"), _order(seed).alias("place")))
    sizes = sizes.withColumn("in_block", F.shiftright("place", 32))
    found = sizes.groupBy("source", "in_block").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    names = sorted({r.source for r in found}, key=lambda s: (s is None, s or ""))
    number = {name: k for k, name in enumerate(names)}
    blocks = np.zeros((len(names), BLOCKS), np.int64)
    rows = np.zeros(len(names), np.int64)
    for r in found:
        blocks[number[r.source], r.in_block] = r["size"]
        rows[number[r.source]] += r.rows
    totals = blocks.sum(1)
    own = [weights[s] for s in names] if isinstance(weights, dict) else [weights[k % len(weights)] for k in range(len(names))]
    goals = targets(totals.tolist(), own, volume * float(totals.sum()))

    # Whole passes, then the block in which the last pass ends.
    whole = [int(g // t) if t else 1 for g, t in zip(goals, totals.tolist())]
    missing = [g - w * t for g, w, t in zip(goals, whole, totals.tolist())]
    until = [int(np.searchsorted(np.cumsum(row), m, side="right")) if m >= 1 else -1 for row, m in zip(blocks, missing)]
    keys = ["" if name is None else f"={name}" for name in names]
    cut = [(key, b, int(round(m - row[:b].sum())), int(64 * 2**40 // n)) for key, b, m, row, n in zip(keys, until, missing, blocks, rows) if 0 <= b < BLOCKS]
    spark = docs.sparkSession
    last = _last_documents(sizes, spark.createDataFrame(cut, "key string, block int, missing long, step long")) if cut else {}

    # Blocks drawn from each source, over all passes, in the order in which the shards take them.
    quotas = np.array([w * BLOCKS + (min(u, BLOCKS - 1) + 1) for w, u in zip(whole, until)], np.int64)
    ends = np.cumsum(split_quotas(quotas, shards, seed), axis=0).T if len(names) else np.zeros((0, shards), np.int64)
    rules = [
        (key, int(t), g, w, u, *last.get(key, (None, [])), e.tolist())
        for key, t, g, w, u, e in zip(keys, totals, goals, whole, until, ends)
    ]
    rules = spark.createDataFrame(rules, "key string, source_size long, target double, passes int, block int, until long, last array<long>, ends array<long>")
    place, in_block = F.col("place"), F.shiftright("place", 32)
    more = (in_block < F.col("block")) | ((in_block == F.col("block")) & (place <= F.coalesce("until", F.lit(-1)))) | F.array_contains("last", place)
    copies = F.col("passes") + more.cast("int")

    def shard(copy):
        # The last document may come from a block beyond those drawn; it goes with the last block.
        block = F.least(copy * BLOCKS + in_block, F.element_at("ends", -1) - 1)
        return F.size(F.filter("ends", lambda end: end <= block))

    drawn = F.when(copies > 0, F.transform(F.sequence(F.lit(0), copies - 1), shard)).otherwise(F.array().cast("array<int>"))
    names = [c for c in docs.columns if c not in ("size", "source_size", "target", "shards")]
    kept = F.struct(*[F.col(f"`{c}`") for c in names]).alias("kept")
    rows = docs.select(kept, _key().alias("key"), size.alias("size"), _order(seed).alias("place"))
    return rows.join(F.broadcast(rules), "key").select(*[F.col(f"kept.`{c}`") for c in names], "size", "source_size", "target", drawn.alias("shards"))


def shuffled_shards(mixed: DataFrame, seed: int = 17) -> DataFrame:
    """The documents of a mix as often as they were drawn, each shard together and in random order.

    Spark cuts shards that are too large for one task into several, by its advisory
    partition size, and puts small ones together, so the tasks follow the volume.
    """
    copies = mixed.select("*", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64(F.lit(seed), "doc_id", "copy")
    return copies.hint("rebalance", "shard").sortWithinPartitions("shard", order).drop("copy")


def source_mix(spark, sf_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 3, 1 and 2 in turn."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    mixed = mix_sources(docs, [3, 1, 2])
    return mixed.select("doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).alias("taken"), "shards")
