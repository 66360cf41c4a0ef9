"""Operators on single documents: exact round trips, brute force and held-out quality."""

import hashlib
import os
import zlib

import numpy as np
import pytest

from stockwright.llm import chunks, language, licences, mixing, packing, quality, rules, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, kept string, size long"
#: Texts made up for the tests; the insults are plain samples of abusive words.
ODD = [
    (1, None, None, None, "x", 1), (2, "", "en", "a", None, 2), (3, "  \n ", "en", "a", "x", 3), (4, "123 !!", None, "b", "x", 4),
    (5, "the cat and the dog", "en", "b", "x", 5), (5, "the cat and the dog", "en", "b", "x", 5), (None, "der Hund und die Katze", "de", None, "x", None),
    (7, "ein sehr langer Text " * 9000, "de", "a", "x", 7), (8, "Released under the MIT-license!", "en", "a", "x", 8),
]


@pytest.fixture(scope="module")
def odd_texts(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def no_texts(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(k, k % 2, k % 2) for k in range(9)], "doc_id long, quality int, toxic int")


def test_odd_and_missing_texts_have_results(odd_texts, no_texts, labels):
    for docs, n in ((odd_texts, len(ODD)), (no_texts, 0)):
        assert language.identify_language(docs).count() == n
        assert quality.score_quality(docs, labels).where("score between 0 and 1").count() == n
        assert quality.score_quality(docs, labels.limit(0)).count() == n
        assert toxicity.score_toxicity(docs, labels).where("severity >= 0").count() == n
        assert toxicity.score_toxicity(docs, labels.limit(0)).where("not toxic").count() == n
        assert rules.judge_quality(docs).count() == n
        assert chunks.fingerprint_documents(docs).count() == n
        assert mixing.mix_sources(docs, [3, 1, 2]).count() == n
    assert language.identify_language(odd_texts).where("doc_id in (1, 2, 3, 4)").select("lang_pred").distinct().collect() == [("und",)]


def test_language_quality_and_toxicity_hold_on_unseen_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality", "toxic")
    found = language.document_languages(spark, sf001).where("held_out").join(docs, "doc_id").toPandas()
    assert (found.lang_pred == found.lang).mean() > 0.97
    found = quality.document_quality(spark, sf001).where("held_out").join(labels, "doc_id").toPandas()
    assert (found.predicted == found.quality).mean() > 0.97
    found = toxicity.document_toxicity(spark, sf001).withColumnRenamed("toxic", "found").join(labels, "doc_id").toPandas()
    found = found[[zlib.crc32(str(k).encode()) % 3 == 1 for k in found.doc_id]]
    assert found[found.toxic == 1].found.mean() > 0.7 and found[found.toxic == 0].found.mean() < 0.02
    found = rules.judged_documents(spark, sf001).join(labels, "doc_id").where("n_words >= 20").toPandas()
    assert found[found.quality == 1].kept.mean() > 0.95 and found[found.quality == 0].kept.mean() < 0.1


def test_every_labelled_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "LANGUAGES", 2)
    rows = [(k, f"word{k % 5} and more", f"l{k % 5}") for k in range(60)]
    assert language._train(spark.createDataFrame(rows, "doc_id long, text string, lang string")).labels == [f"l{k}" for k in range(5)]


def test_quality_counts(spark):
    line = "one two three four five six seven eight nine"
    rows = [(1, f"{line}\n{line}\n \nA|b"), (2, "a a a a a a a a a"), (3, None)]
    found = {r.doc_id: r for r in rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_words, found[1].n_dup_lines, found[1].n_symbols, found[1].n_repeat_words) == (19, 1, 1, 18)
    assert (found[2].n_repeat_words, found[2].base_failed, found[3].n_words, found[3].kept) == (9, True, 0, False)


def test_targets_share_the_excess():
    assert mixing.targets([100, 10, 90], [3, 1, 2], 300) == pytest.approx([168, 20, 112])
    assert mixing.targets([0, 0], [1, 1], 0) == [0.0, 0.0]


def test_shard_quotas_are_exact():
    quotas = np.array([256, 0, 31, 512])
    split = mixing.split_quotas(quotas, 7, 5)
    assert split.shape == (7, 4) and (split.sum(0) == quotas).all() and (split >= 0).all()
    assert np.ptp(split.sum(1)) <= 7


def test_mix_meets_targets_and_repeats_itself(spark, sf001):
    mix = mixing.source_mix(spark, sf001).toPandas()
    source = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source").toPandas().set_index("doc_id").source
    by_source = mix.groupby(mix.doc_id.map(source)).agg({"taken": "sum", "target": "first"})
    assert ((by_source.taken / by_source.target - 1).abs() < 0.03).all()
    assert (mix.taken <= 2 * mix["size"]).all()
    again = mixing.source_mix(spark, sf001).toPandas().set_index("doc_id").taken
    assert again.to_dict() == mix.set_index("doc_id").taken.to_dict()


def test_packed_ids_equal_the_tokenizer(spark, odd_texts, sf001):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(300).select("doc_id", "text").unionByName(odd_texts.where("doc_id < 5 or doc_id = 7").selectExpr("-doc_id doc_id", "text"))
    draw = np.random.default_rng(3)
    codes = [c for c in (*range(1, 0x3000), *range(0x1F300, 0x1F600))]
    more = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>\n", "<|endoftext", *("".join(map(chr, draw.choice(codes, 60))) for _ in range(100))]
    docs = docs.unionByName(spark.createDataFrame([(-100 - k, text) for k, text in enumerate(more)], "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    pieces = packing.pack_documents(docs).toPandas()
    for doc_id, own in pieces.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
    placed = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert (placed.cumsum() - pieces.length == pieces.offset).all() and placed.sum().max() <= 2048
    assert pieces.sequence_id.nunique() <= pieces.length.sum() / 2048 * 1.02 + docs.rdd.getNumPartitions()


def test_licence_notices_with_changes(spark):
    rows = [(1, "Zürich. Released under the\nMIT license, ok"), (2, "This work is licensed under the new GNU General Public License, version 3."), (3, "a license to sing"), (4, None)]
    found = {r.doc_id: r for r in licences.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {k: r.licence for k, r in found.items()} == {1: "MIT", 2: "GPL-3.0"}
    assert rows[0][1][found[1].start : found[1].end] == "Released under the\nMIT license" and found[2].coverage == 1.0


def notices_in(spark, texts: list[str], **options) -> list[list[str]]:
    found = licences.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), **options).orderBy("start").collect()
    return [[r.licence for r in found if r.doc_id == k] for k in range(len(texts))]


def test_other_licences_do_not_pass_for_a_known_one(spark):
    known = {k: licences.NOTICES[k] for k in ("GPL-3.0", "CC-BY-NC-4.0")}
    gnu = "This work is licensed under the GNU {}General Public License, version {}"
    texts = ["Licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0", "Licensed under CC BY-NC-SA 4.0", gnu.format("", 2), gnu.format("Affero ", 3), gnu.format("Lesser ", 3), gnu.format("", 3)]
    assert notices_in(spark, texts, notices=known) == [[]] * 6 + [["GPL-3.0"]]


def test_reservations_and_whole_licences_are_found(spark):
    whole = ["MIT", "BSD-3-Clause", "GPL-2.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0", "Unlicense"]
    found = notices_in(spark, ["(c) Ada. All rights reserved.", *[licences.NOTICES[f"{name} text"] for name in whole]])
    assert found == [["Reserved"], *[[f"{name} text"] for name in whole]]
    names = ["CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-3.0", "GPL-2.0", "AGPL-3.0", "LGPL-2.1", "LGPL-3.0 notice", "CC-BY-SA-4.0 notice", "MIT notice"]
    assert notices_in(spark, [licences.NOTICES[name] for name in names]) == [[name] for name in names]
    assert notices_in(spark, ["Use it under the Acme terms of trade."], notices={"Acme": "under the Acme terms of trade"}) == [["Acme"]]


def test_each_repeated_notice_has_a_row(spark):
    assert notices_in(spark, ["Released under the MIT License\n" * 4]) == [["MIT"] * 4]


def test_fingerprints_follow_edits(spark, monkeypatch):
    monkeypatch.setattr(chunks, "RANGE", 4000)
    draw = np.random.default_rng(1)
    texts = {k: "".join(draw.choice(list("abcdé  "), 700)) for k in range(0, 60, 2)}
    texts[8] = texts[6]
    rows = [*texts.items(), (100, None), (101, "")]
    found = {r.doc_id: r for r in chunks.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    after = {k: (rows[(n + 1) % len(rows)][1] or "") for n, (k, _) in enumerate(rows)}
    for k, text in rows:
        text = text or ""
        half = len(text) // 2
        assert found[k].edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[k][:half]).encode()).hexdigest()
    assert found[6].near_next == 1.0 and found[6].fingerprint == found[8].fingerprint and found[10].near_next < 0.2
    assert 0.3 < np.mean([found[k].near_edited for k in texts]) < 0.7 and found[100].near_next == 1.0
    prefixed = chunks.fingerprints([("new " + texts[2]).encode(), texts[2].encode()])
    assert chunks.containment(*prefixed) > 0.7
