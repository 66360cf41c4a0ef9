"""Quality rules combined by weak supervision instead of all-must-pass filtering.

Each rule votes good or bad on a document, or abstains. Expectation-maximisation
over how often each pattern of votes occurs estimates how reliable each rule's
votes are, without labels, and so the probability that a document is good.
Everything is a column expression; of the documents only the counts of vote
patterns, at most 3 to the number of rules, come together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.graphs import saved

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 8
STEPS = 30


def _repeated_windows(words: Column) -> Column:
    """A hash of each window of 8 words, in order."""
    return F.transform(
        F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)).otherwise(F.array().cast("array<int>")),
        lambda k: F.xxhash64(*[F.get(words, k + i) for i in range(WINDOW)]),
    )


def measure(docs: DataFrame) -> DataFrame:
    """Count what the rules look at: one row for each document, with doc_id.

    n_words; word_chars, characters in words; n_symbols, characters of
    #*$%&|<>; n_signs, punctuation and symbols of any kind; n_capitals, letters A-Z; n_distinct, different words; n_lines,
    lines with a word; n_dup_lines, those equal to an earlier one;
    n_repeat_words, words in 8-word windows that occur twice or more. A null
    text has none of them.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        "text",
        F.array_remove(F.split("text", BLANKS), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", r"[^\p{P}\p{S}]+", "")).cast("long").alias("n_signs"),
        F.length(F.regexp_replace("text", r"[^A-Z]+", "")).cast("long").alias("n_capitals"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_windows(F.col("words")).alias("windows"),
    )
    # Only texts with a repeated window have theirs sorted, so that equal ones are neighbours.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.array_sort(F.transform("windows", lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
    counted = counted.withColumn("ordered", F.when(repeats, ordered))
    same = lambda x, k: (F.get("ordered", k - 1)["h"] == x["h"]) | (F.get("ordered", k + 1)["h"] == x["h"])
    starts = F.array_sort(F.transform(F.filter("ordered", lambda x, k: F.coalesce(same(x, k), F.lit(False))), lambda x: x["k"]))
    counted = counted.withColumn("starts", starts)
    covered = F.transform("starts", lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", k + 1) - s, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda x, n: x + n)
    return counted.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("windows", "ordered", "starts")


def _vote(good: str, bad: str) -> Column:
    return F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0)


def votes() -> Column:
    """Each rule's vote: 1 good, -1 bad, 0 abstains."""
    return F.array(
        _vote("n_symbols = 0", "20 * n_symbols > n_words"),
        _vote("100 * n_signs < 8 * word_chars", "100 * n_signs > 12 * word_chars"),
        _vote("n_lines > 2 and n_dup_lines = 0", "10 * n_dup_lines > 3 * n_lines"),
        _vote("n_words >= 50 and n_repeat_words = 0", "10 * n_repeat_words > n_words"),
        _vote("word_chars between 3 * n_words and 9 * n_words", "word_chars < 2 * n_words or word_chars > 14 * n_words"),
        _vote("10 * n_capitals < word_chars", "10 * n_capitals > 4 * word_chars"),
        _vote("n_words >= 50 and 5 * n_distinct > n_words", "n_words >= 50 and 10 * n_distinct < n_words"),
    )


RULES = 7
_MODEL = "struct<prior: double, good: array<double>, bad: array<double>>"
#: A document's chance of being good, given its votes and a model: how often a rule's vote is right on good and on bad ones.
_CHANCE = """1 / (1 + exp(-aggregate(sequence(0, size({votes}) - 1), ln({m}.prior / (1 - {m}.prior)), (x, r) -> x + case {votes}[r]
    when 1 then ln({m}.good[r] / (1 - {m}.bad[r])) when -1 then ln((1 - {m}.good[r]) / {m}.bad[r]) else 0D end)))"""
#: The share of a rule's votes that are right, with ten votes of which eight are right added.
_SHARE = """transform(sequence(0, size(m.good) - 1), r -> (8D + aggregate(e, 0D, (x, j) -> x + if(j.votes[r] = {right}, j.n * {chance}, 0D)))
    / (10D + aggregate(e, 0D, (x, j) -> x + if(j.votes[r] <> 0, j.n * {chance}, 0D))))"""
ESTIMATE = f"""
aggregate(
  sequence(1, {STEPS}),
  cast(named_struct('prior', 0.8D, 'good', array_repeat(0.95D, {RULES}), 'bad', array_repeat(0.5D, {RULES})) as {_MODEL}),
  (m, step) -> transform(
    array(transform(patterns, j -> named_struct('votes', j.votes, 'n', j.n, 'p', {_CHANCE.format(votes="j.votes", m="m")}))),
    e -> cast(named_struct(
      'prior', (8D + aggregate(e, 0D, (x, j) -> x + j.n * j.p)) / (10D + aggregate(e, 0D, (x, j) -> x + j.n)),
      'good', {_SHARE.format(right=1, chance="j.p")},
      'bad', {_SHARE.format(right=-1, chance="(1 - j.p)")}
    ) as {_MODEL}))[0])
"""


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measure each document, and give the probability that it is good and whether to keep it.

    docs needs doc_id and text. Returns doc_id, the counts of measure(),
    base_failed (under 20 words, or over 30% of them in repeated windows),
    p_good and kept. Documents that fail the base rule are never kept and have no
    say in the estimate. A row that occurs twice is judged twice.
    """
    base = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    measured = saved(measure(docs).withColumn("base_failed", base).withColumn("votes", votes()))
    patterns = measured.where("not base_failed").groupBy("votes").agg(F.count("*").alias("n"))
    model = patterns.agg(F.sort_array(F.collect_list(F.struct("votes", "n"))).alias("patterns")).select(F.expr(ESTIMATE).alias("m")).first().m
    fixed = F.struct(
        F.lit(model.prior).alias("prior"), F.array(*map(F.lit, model.good)).alias("good"), F.array(*map(F.lit, model.bad)).alias("bad")
    )
    judged = measured.withColumn("model", fixed).withColumn("p_good", F.expr(_CHANCE.format(votes="votes", m="model")))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)).drop("model", "votes")


def judged_documents(spark, sf_dir: str) -> DataFrame:
    """The quality counts of each document and whether the rules keep it."""
    judged = judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")
