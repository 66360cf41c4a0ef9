"""Stretches in which a text repeats itself at once: the same words over and over.

A text is read word by word. Its suffix automaton's links form a tree in which the
path from the root to a prefix holds all suffixes of that prefix. Each node is
coloured with the word at which its strings last ended. A link-cut tree keeps equally
coloured paths together, so that appending a word recolours its whole path in a few
steps, one for each old colour. A suffix of length n that last ended d <= n words ago
is a square of period d; the squares that start at one place grow into one run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.words import Words, mix, run_hashes, slices

#: Shorter runs don't count.
MIN_WORDS = 12


def suffix_links(values: list) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of a sequence: each state's longest string and link, and the state of each prefix."""
    length, link, following, prefixes = [0], [-1], [{}], []
    last = 0
    for value in values:
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        following.append({})
        state = last
        while state >= 0 and value not in following[state]:
            following[state][value] = new
            state = link[state]
        if state >= 0:
            target = following[state][value]
            if length[target] > length[state] + 1:
                copy = len(length)
                length.append(length[state] + 1)
                link.append(link[target])
                following.append(following[target].copy())
                link[target] = copy
                while state >= 0 and following[state].get(value) == target:
                    following[state][value] = copy
                    state = link[state]
                target = copy
            link[new] = target
        last = new
        prefixes.append(new)
    return length, link, prefixes


class ColouredPaths:
    """A link-cut tree over a fixed tree: each preferred path has one colour, kept at the root of its splay tree."""

    def __init__(self, parents: list[int]):
        self.up = [p + 1 for p in parents]  # nodes count from 1 here; 0 is none
        self.up.insert(0, 0)
        self.left, self.right, self.colour = ([0] * len(self.up) for _ in range(3))

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        above = up[p]
        if left[above] == p:
            left[above] = x
        elif right[above] == p:
            right[above] = x
        else:
            self.colour[x] = self.colour[p]
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner:
            up[inner] = p
        up[p], up[x] = x, above

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while True:
            p = up[x]
            if not p or left[p] != x and right[p] != x:
                return
            above = up[p]
            if above and (left[above] == p or right[above] == p):
                self._rotate(p if (left[above] == p) == (left[p] == x) else x)
            self._rotate(x)

    def recolour(self, node: int, colour: int):
        """Give the path from the root to a node a colour above 0; yields the lowest node and the colour of each part that had one."""
        up, right, colours = self.up, self.right, self.colour
        x, below = node + 1, 0
        while x:
            self._splay(x)
            if colours[x]:
                yield x - 1, colours[x]
            if right[x]:
                colours[right[x]] = colours[x]
            right[x] = below
            below, x = x, up[x]
        self._splay(node + 1)
        colours[node + 1] = colour


def runs(values: list, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each maximal run of a sequence, in this order.

    A run is at least twice its period and min_words long.
    """
    length, link, prefixes = suffix_links(values)
    paths, ends = ColouredPaths(link), {}
    for k, node in enumerate(prefixes, 1):
        for lowest, last in paths.recolour(node, k):
            period = k - last
            if length[lowest] >= period:
                ends[k - period - length[lowest], period] = k
    return sorted((start, end - start, period) for (start, period), end in ends.items() if end - start >= min_words)


def _candidates(words: Words, min_words: int) -> list[tuple[int, int, int]]:
    """Stretches that hold all runs: the text of each, its first word, and the one after its last.

    Every word of a run lies in a group of min_words / 2 words that the text has twice.
    """
    size = max(min_words // 2, 1)
    starts, texts = words.windows(size)
    keys = run_hashes(words.hashes(), starts, starts + size) ^ mix(texts.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    twice = starts[order[np.append(same, False) | np.insert(same, 0, False)]] if len(keys) else starts
    depth = np.zeros(words.first[-1] + 1, np.int32)
    np.add.at(depth, twice, 1)
    np.add.at(depth, twice + size, -1)
    covered = np.cumsum(depth[:-1]) > 0
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    edges = np.flatnonzero(np.diff(covered, prepend=False, append=False) | np.append(np.diff(text, prepend=0) > 0, False))
    edges = np.unique([*edges, len(covered)])
    return [(int(text[a]), int(a), int(b)) for a, b in zip(edges, edges[1:]) if covered[a] and b - a >= min_words]


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find where each text repeats itself at once, and write it without the repeats.

    docs needs doc_id and text; other columns are left out. Words are parted by
    ASCII white space. A run is a longest stretch of words with one smallest period,
    at least twice that period and min_words long.

    Returns one row for each row: doc_id, runs (start, length and period in words, in
    this order) and collapsed: the words joined by single spaces, without those that
    a run repeats. Null and empty texts have no run and an empty collapsed text. A
    task holds one text at a time, about 25 times its bytes, and 1 kB for each word in
    stretches that come back; a text of 100 MB needs executors with 3 GB for each
    Python worker, or more if all of it repeats.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches):
        for part in slices(batches):
            texts = part.column("text")
            words = Words(texts)
            found = [[] for _ in range(len(texts))]
            data = words.data.tobytes()
            for text, low, high in _candidates(words, min_words):
                own = data[words.starts[low] : words.ends[high - 1]].split()
                first = low - int(words.first[text])
                found[text] += [(start + first, length, period) for start, length, period in runs(own, min_words)]
            collapsed = []
            for k, places in enumerate(found):
                own = data[words.offsets[k] : words.offsets[k + 1]].split()
                for start, length, period in places:
                    own[start + period : start + length] = [None] * (length - period)
                collapsed.append(b" ".join(filter(None, own) if places else own).decode())
            named = [[dict(zip(("start", "length", "period"), place)) for place in places] for places in found]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(named, pa.list_(run)), pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(search, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """For each document how many runs it has, the longest one, and digests of all runs and of the text without repeats."""
    found = find_runs(docs)
    by_length = F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    longest = found.select("*", F.array_max(by_length).alias("top"), F.array_join(lines, "").alias("lines"))
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
