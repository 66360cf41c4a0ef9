"""How far the sources of one language differ in their words.

Every pair of groups is compared over every kept term. This work is a cube: groups
by groups by terms. It is cut into cells of a bounded size, one for each two blocks of
groups and one block of terms. A slice of counts (a block of groups by a block of
terms) is copied to the cells that need it; each cell compares its groups over its
terms, and the partial sums are added up along the terms.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.llm.graphs import saved
from stockwright.llm.words import LETTERS, SLICE_BYTES, Words, slices, text_bytes
from stockwright.operators.joins import join_small

#: Shares are whole billionths; each count is raised by so much, so that no share is 0.
SCALE, RAISE = 1_000_000_000, 5
#: Groups and terms along one side of a cell, on average.
GROUPS, TERMS = 64, 8192
GROUP = ["lang", "source"]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each term of the texts: the number of its text, its number in the vocabulary, and the vocabulary."""
    words = Words(texts, LETTERS)
    letters = _LOWER[words.data[LETTERS[words.data]]]
    offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    terms = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    return np.repeat(np.arange(len(texts)), words.counts), terms.indices.to_numpy(), terms.dictionary


def _in_parts(text: pa.Array) -> pa.Array:
    """One long text as several, cut where no word is."""
    data, _ = text_bytes(text)
    gaps = np.flatnonzero(~LETTERS[data])
    wanted = np.searchsorted(gaps, np.arange(SLICE_BYTES, len(data), SLICE_BYTES))
    cuts = np.unique([0, *gaps[wanted[wanted < len(gaps)]], len(data)])
    return pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))


def _counted(batch: pa.RecordBatch) -> pa.RecordBatch:
    """For each group and term of a batch: how often it occurs, and in how many texts."""
    texts = batch.column("text")
    groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], GROUP)
    names = groups.to_pylist()
    numbers = {name: k for k, name in enumerate(dict.fromkeys((g["lang"], g["source"]) for g in names))}
    group = np.array([numbers[g["lang"], g["source"]] for g in names])
    if len(texts) == 1 and len(text_bytes(texts)[0]) > SLICE_BYTES:
        whole = _in_parts(texts)
        parts = [_terms(whole.slice(k, 1)) for k in range(len(whole))]
        used = pa.chunked_array([part[2] for part in parts]).dictionary_encode().combine_chunks()
        n = np.bincount(used.indices.to_numpy(), np.concatenate([np.bincount(p[1], minlength=len(p[2])) for p in parts])).astype(np.int64)
        terms, at, docs = used.dictionary, np.zeros(len(n), np.int64), np.ones(len(n), np.int64)
    else:
        text, term, vocabulary = _terms(texts)
        keys, n = np.unique(term * len(numbers) + group[text], return_counts=True)
        once = np.unique(term * len(texts) + text)
        docs = np.unique(once // len(texts) * len(numbers) + group[once % len(texts)], return_counts=True)[1]
        terms, at = vocabulary.take(pa.array(keys // len(numbers))), keys % len(numbers)
    sides = [pa.array(side, pa.string()).take(pa.array(at)) for side in zip(*numbers)]
    return pa.RecordBatch.from_arrays([*sides, pc.cast(terms, pa.string()), pa.array(n), pa.array(docs)], [*GROUP, "term", "n", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """How often each group (lang, source) uses each term, and in how many documents: lang, source, term, n, docs.

    Terms are runs of letters A-Z, in lower case, and of characters beyond ASCII.
    """

    def count(batches):
        for part in slices(batches):
            yield _counted(part)

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str | Column, total: str, terms: str) -> Column:
    """The share of a term in billionths, plus one; exact however large the counts are."""
    n = F.col(n) if isinstance(n, str) else n
    raised = (n + RAISE).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    whole = F.call_function("div", raised, (F.col(total) + RAISE * F.col(terms)).cast("decimal(20,0)"))
    return F.lit(1) + F.when(F.col(terms) > 0, whole).otherwise(0)


def _partial_distances(cell: pa.Table) -> pa.Table:
    """The differences between the groups of two blocks, over the terms of one block."""
    sides = []
    used = pc.list_flatten(cell.column("terms")).combine_chunks().dictionary_encode()
    codes, width = used.indices.to_numpy(), len(used.dictionary)
    shares = pc.list_flatten(cell.column("shares")).to_numpy()
    ends = np.cumsum(pc.list_value_length(cell.column("terms")).to_numpy())
    rest = cell.column("rest").to_numpy()
    dense = np.repeat(rest[:, None], width, axis=1)
    dense[np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)), codes] = shares
    names, side = cell.column("source").to_pylist(), cell.column("side").to_numpy()
    across = cell.column("a")[0].as_py() != cell.column("b")[0].as_py()
    # Terms that no group of the cell has differ by the shares of absent terms; the first block of terms adds these for all.
    terms = cell.column("kept")[0].as_py() if cell.column("block")[0].as_py() == 0 else 0
    for k in range(len(names)):
        others = np.flatnonzero(side == 1) if across else np.arange(k + 1, len(names))
        if across and side[k] == 1 or not len(others):
            continue
        value = np.abs(dense[others] - dense[k]).sum(axis=1) + (terms - width) * np.abs(rest[others] - rest[k])
        sides.append(pa.table({"one": [names[k]] * len(others), "two": [names[j] for j in others], "value": value}))
    empty = pa.table({"one": pa.array([], pa.string()), "two": pa.array([], pa.string()), "value": pa.array([], pa.int64())})
    out = pa.concat_tables([empty, *sides])
    return out.add_column(0, "lang", pa.array([cell.column("lang")[0].as_py()] * len(out), pa.string()))


def audit_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare the sources of each language by their words.

    docs needs text, lang and source, where a null counts as ''; each repeated row
    counts. A language keeps the terms of at least min_docs of its documents. A
    group's share of a term is its count plus 5, against all counts raised alike,
    in billionths, rounded down, plus one.

    Returns lang, source, part, item, value and rank. Part 'pair': how far the group
    is from each other source of its language, summed over all kept terms. Part
    'term': the top_terms terms that it uses most beyond the whole language, by how
    much. Ties are ranked by item. A task holds at most one cell of the cube, about
    10 MB, or the terms of one text.
    """
    whole = Window.partitionBy("lang", "term")
    counts = term_counts(docs).withColumns({"all_n": F.sum("n").over(whole), "all_docs": F.sum("docs").over(whole)})
    used = saved(counts.where(F.col("all_docs") >= min_docs).drop("docs", "all_docs"))

    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in GROUP]).distinct()
    totals = used.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    kept = used.groupBy("lang", "term").agg(F.first("all_n").alias("all_n"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("all_n").alias("lang_total"))
    sizes = groups.groupBy("lang").agg(F.count("*").alias("groups")).join(langs, "lang", "left")
    heads = saved(groups.join(totals, GROUP, "left").join(sizes, "lang").na.fill(0, ["total", "kept", "lang_total"]))
    shares = join_small(used, heads, GROUP).withColumn("share", _share("n", "total", "kept"))

    terms = shares.select(*GROUP, F.col("term").alias("item"), (F.col("share") - _share("all_n", "lang_total", "kept")).alias("value")).where("value > 0")
    return _ranked(_pair_distances(heads, shares), "pair").unionByName(_ranked(terms, "term").where(F.col("rank") <= top_terms))


def _pair_distances(heads: DataFrame, shares: DataFrame) -> DataFrame:
    """The distance of each group from each other one of its language: lang, source, item, value."""
    blocks = F.ceil(F.greatest("kept", F.lit(1)) / TERMS)
    filled = shares.groupBy(*GROUP, F.pmod(F.xxhash64("term"), blocks).alias("block")).agg(
        F.collect_list("term").alias("terms"), F.collect_list("share").alias("shares"))
    # Every group has a slice of every block, if only an empty one, so that each cell sees all its groups.
    every = heads.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    slices_ = every.join(filled, [*GROUP, "block"], "left")
    n = F.ceil(F.col("groups") / GROUPS)
    own = F.pmod(F.xxhash64("source"), n)
    cells = slices_.select(
        "lang", "source", "block", "kept", _share(F.lit(0), "total", "kept").alias("rest"), own.alias("own"),
        F.coalesce("terms", F.array().cast("array<string>")).alias("terms"), F.coalesce("shares", F.array().cast("array<long>")).alias("shares"),
        F.explode(F.sequence(F.lit(0).cast("long"), n - 1)).alias("other"),
    ).withColumns({"a": F.least("own", "other"), "b": F.greatest("own", "other"), "side": (F.col("own") > F.col("other")).cast("int")})
    partial = cells.groupBy("lang", "a", "b", "block").applyInArrow(_partial_distances, "lang string, one string, two string, value long")
    pairs = partial.groupBy("lang", F.least("one", "two").alias("one"), F.greatest("one", "two").alias("two")).agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("two").alias("item")), F.struct(F.col("two").alias("source"), F.col("one").alias("item"))))
    return pairs.select("lang", both.alias("x"), "value").select("lang", "x.*", "value")


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(spark, sf_dir: str) -> DataFrame:
    """How far each source is from the others of its language, and the terms that mark it."""
    return audit_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
