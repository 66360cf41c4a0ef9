"""Distances between sources against a plain count of all words, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from stockwright.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def made_up_documents() -> list[tuple]:
    draw = random.Random(2)
    words = ["Über", "naïve", "x1y", "the", "The", "a-b", "漢字", "zoë's", *[f"w{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(90)]]
    rows = []
    for k in range(500):
        lang, source = draw.choice(["en", "en", "de", None]), draw.choice(["a", "b", "b", "c", "é", "", None, "d"])
        favoured = words[: 20 + 10 * len(source or "")] if draw.random() < 0.5 else words
        rows.append((k, " ".join(draw.choices(favoured, k=draw.randrange(30))), lang, source, "x", k))
    rare = [(900, "only once here", "fr", "a", None, 1), (901, None, "fr", "b", None, 1), (902, "", "en", "empty", None, 1), (902, "", "en", "empty", None, 1)]
    return rows + rare


def plain_audit(rows: list[tuple], min_docs: int, top: int) -> list[tuple]:
    counts, spread = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        fold = "".join(c.lower() if c.isascii() else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", fold)
        counts[lang or "", source or ""].update(terms)
        spread[lang or ""].update(set(terms))
    out = []
    for lang in spread:
        kept = [t for t, n in spread[lang].items() if n >= min_docs]
        whole = sum((c for (own, _), c in counts.items() if own == lang), Counter())
        shares = {}
        for name, c in [*((s, c) for (own, s), c in counts.items() if own == lang), (None, whole)]:
            total = sum(c[t] for t in kept) + 5 * len(kept)
            shares[name] = {t: 1 + 1_000_000_000 * (c[t] + 5) // total for t in kept}
        for name in shares.keys() - {None}:
            pairs = [(other, sum(abs(shares[name][t] - shares[other][t]) for t in kept)) for other in shares.keys() - {None, name}]
            terms = [(t, shares[name][t] - shares[None][t]) for t in kept if counts[lang, name][t] and shares[name][t] > shares[None][t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:limit]
                out += [(lang, name, part, item, value, k) for k, (item, value) in enumerate(ranked, 1)]
    return out


@pytest.mark.parametrize("groups, terms, part_bytes", [(64, 8192, 4 << 20), (2, 7, 4 << 20), (1, 1, 16)])
def test_distances_equal_a_plain_count(spark, monkeypatch, groups, terms, part_bytes):
    monkeypatch.setattr(divergence, "GROUPS", groups)
    monkeypatch.setattr(divergence, "TERMS", terms)
    monkeypatch.setattr(divergence, "SLICE_BYTES", part_bytes)
    rows = made_up_documents()
    found = divergence.audit_divergence(spark.createDataFrame(rows, SCHEMA), min_docs=20, top_terms=9).collect()
    assert sorted(map(tuple, found)) == sorted(plain_audit(rows, 20, 9))


def test_long_texts_are_counted_in_parts(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(divergence, "SLICE_BYTES", 50)
    text = "Ein Wort, zwei Wörter. " * 40 + "ohneluecke" * 30
    batch = pa.RecordBatch.from_pydict({"lang": ["de"], "source": ["a"], "text": [text]})
    found = {row["term"]: (row["n"], row["docs"]) for row in divergence._counted(batch).to_pylist()}
    assert found == {"ein": (40, 1), "wort": (40, 1), "zwei": (40, 1), "wörter": (40, 1), "ohneluecke" * 30: (1, 1)}


def test_no_documents(spark):
    assert divergence.audit_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
