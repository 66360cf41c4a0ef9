"""Runs against every stretch and period tried in turn, on texts made up for the tests."""

import hashlib
import random
import re

import pytest

from stockwright.llm import repeats

SCHEMA = "doc_id long, text string, runs string, start long"


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """Each maximal stretch in which words some places apart agree, unless a shorter period also fits it."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        k = 0
        while k + period < len(words):
            start = k
            while k + period < len(words) and words[k] == words[k + period]:
                k += 1
            if k - start >= period and k + period - start >= least:
                found.setdefault((start, k + period - start), period)
            k += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts() -> list[str | None]:
    draw = random.Random(4)
    texts = []
    for k in range(400):
        words = draw.choices(["a", "b", "ß", "word", "Word", "x,"][: 2 + k % 5], k=draw.randrange(60))
        if k % 4 == 0:
            words = draw.choices([f"w{n}" for n in range(300)], k=80) + words * 3 + ["end"] + words[:9] * 4
        texts.append(draw.choice([" ", "\n", " \t "]).join(words))
    return [*texts, None, "", " \n", "a " * 12, "a " * 11, "one two three " * 9000, "no break\x1f" * 12]


@pytest.mark.parametrize("least", [12, 5])
def test_runs_equal_brute_force(spark, least):
    texts = made_up_texts()
    rows = [(k, text, "x", 1) for k, text in enumerate(texts)] + [(3, texts[3], None, None), (None, texts[8], None, 1)]
    found = repeats.find_runs(spark.createDataFrame(rows, SCHEMA).repartition(5), least).collect()
    got = sorted((str(r.doc_id), [tuple(run) for run in r.runs], r.collapsed) for r in found)
    want = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        places = [(0, 27000, 3)] if len(words) == 27000 else plain_runs(words, least)
        gone = {k for start, length, period in places for k in range(start + period, start + length)}
        want.append((str(doc_id), places, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert got == sorted(want)


def test_report(spark):
    text = "x " + "a b c " * 5 + "- " + "d e " * 6 + "f " * 15
    rows = [(1, text), (2, "nothing twice"), (3, None)]
    found = {r.doc_id: r for r in repeats.run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1]) == (1, 3, 1, 15, 3, 5000, digest("1,15,3\n17,12,2\n29,15,1\n"), digest("x a b c - d e f"))
    assert tuple(found[2]) == (2, 0, None, None, None, None, digest(""), digest("nothing twice"))
    assert tuple(found[3]) == (3, 0, None, None, None, None, digest(""), digest(""))


def test_no_documents(spark):
    assert repeats.run_report(spark.createDataFrame([], SCHEMA)).count() == 0
