"""Near copies and repeated passages against brute force, on small texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stockwright.llm import passages, similar
from stockwright.llm.graphs import components
from stockwright.llm.words import Words, run_hashes

SCHEMA = "doc_id long, text string, kept string, row long"


def made_up_texts(seed: int = 3) -> list[tuple]:
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    shared = draw.choices(words, k=45)
    rows = []
    for k in range(120):
        text = draw.choices(words, k=draw.choice([0, 1, 3, 4, 5, 30, 60, 140]))
        if k % 3 == 0:
            text = text + shared
        rows.append((k, " ".join(text), "x", k))
        for copy in range(k % 4):  # copies with a few words changed
            edited = [draw.choice(words) if draw.random() < 0.02 * copy else w for w in text]
            rows.append((1000 * copy + k, "\n".join(edited).upper() if copy == 3 else " ".join(edited), None, 1))
    return [*rows, (5000, None, "x", 1), (5001, "", "x", 1), (5002, " \n\t", "x", 1), rows[5], (None, "alone here", None, None)]


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("sizes", [{}, {"BUCKET": 700, "BLOCK": 900, "SLICE": 500, "MEMBERS": 2, "FREQUENT": 1, "SKETCH": 64}])
def test_near_copies_equal_brute_force(spark, monkeypatch, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(similar, name, size)
    rows = [r for r in made_up_texts() if r[0] is not None]
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min(r[0] for r, own in zip(rows, group) if own == g) for g in set(group)}
    found = similar.similar_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter(map(tuple, found)) == Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize("frequent", [0, 3, 1000])
def test_linked_sets_share_an_index_key(monkeypatch, frequent):
    monkeypatch.setattr(similar, "FREQUENT", frequent)
    draw = np.random.default_rng(5)
    for n in [*range(1, 40), *draw.integers(40, 700, 200)]:
        rated = np.unique(draw.integers(0, 6, 2 * n).astype(np.uint64) << np.uint64(48) | draw.integers(0, 1 << 48, 2 * n).astype(np.uint64))
        rated = draw.permutation(rated)
        common = -(-8 * n // 10)
        extra = draw.integers(0, n - common + 1)  # shingles of one only, dealt out to both
        one, other = rated[: common + extra], np.concatenate([rated[:common], rated[common + extra : n]])
        assert len(np.intersect1d(*(similar._index_keys(np.sort(x)) for x in (one, other))))


def test_pages_of_common_paragraphs_are_no_candidates(spark):
    draw = random.Random(2)
    pool = [" ".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=40)) for _ in range(60)]
    pages = [(k, "\n".join(draw.sample(pool, 8))) for k in range(600)]
    sets = similar._distinct_sets(spark.createDataFrame(pages, "doc_id long, text string"), 5).checkpoint()
    assert similar._keys(sets, 3).groupBy("key").count().where("count > 50").count()
    assert similar._candidate_links(sets, similar._keys(sets, 3), 4).count() < 30


def test_near_copies_of_no_documents(spark):
    assert similar.similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    assert similar.similar_groups(spark.createDataFrame([(None, None, None, None)], SCHEMA)).collect()[0].n_shingles == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {k: 0 for k in range(1, 41)} | {101: 100}


@pytest.mark.parametrize("bucket", [3_000_000, 2])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(passages, "BUCKET", bucket)
    rows = made_up_texts()
    texts = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    counts = Counter(tuple(t[k : k + 35]) for t in texts for k in range(len(t) - 34))
    expected = Counter()
    for row, text in zip(rows, texts):
        gone = {k + i for k in range(len(text) - 34) if counts[tuple(text[k : k + 35])] > 1 for i in range(35)}
        left = " ".join(w for k, w in enumerate(text) if k not in gone)
        expected[row[0], len(text), len(gone), hashlib.sha256(left.encode()).hexdigest(), row[2], row[3]] += 1
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    clean = lambda text: hashlib.sha256(" ".join(text.split()).encode()).hexdigest()
    assert Counter((r.doc_id, r.n_words, r.n_removed, clean(r.text), r.kept, r.row) for r in found) == expected


def test_windows_that_agree_in_half_their_hash_stay(spark):
    texts = ["a b c d e f g h i j k l m n o p q r s t u v w x y z " * 2 + str(k) for k in range(200_000)]
    texts = [text[36:] for text in texts]  # 35 words that differ in the last one
    words = Words(pa.array(texts))
    assert set(words.counts) == {35}
    half = run_hashes(words.hashes(), words.first[:-1], words.first[1:]).astype(np.uint32)
    order = np.argsort(half)
    at = np.flatnonzero(np.diff(half[order]) == 0)[0]
    rows = [(int(k), texts[k]) for k in order[at : at + 2]]
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text, r.n_removed) for r in found} == {(*row, 0) for row in rows}


def test_passages_of_no_documents(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
