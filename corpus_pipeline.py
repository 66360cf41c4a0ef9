"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and returns what it keeps; run() writes
every result as Parquet and reads it again for the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.language import UNDETERMINED, identify_language
from stockwright.llm.mixing import mix_sources, shuffled_shards
from stockwright.llm.packing import pack_documents
from stockwright.llm.passages import remove_repeated_passages
from stockwright.llm.similar import similar_groups

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters, and take the predicted language as the document's; without labels to learn from, lang stays."""
    found = identify_language(docs).where(F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.when(F.col("lang_pred") != UNDETERMINED, F.col("lang_pred")).otherwise(F.col("lang"))).select(COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies; one without an id only if none has any.

    Rows are told apart by a hash of all their columns, so missing and shared ids cost no other text.
    """
    rows = docs.select(*COLUMNS, F.xxhash64(*COLUMNS).alias("row"))
    groups = similar_groups(rows.select(F.col("row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("row"), "component_id").distinct().join(rows.select("row", "doc_id").distinct(), "row")
    first = members.groupBy("component_id").agg(F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("row"))
    return rows.join(first.select("row"), "row", "left_semi").dropDuplicates(["row"]).select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that occur elsewhere; documents left without a word go."""
    left = remove_repeated_passages(docs).where("n_words > n_removed")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that the sources weigh 3, 1 and 2 in turn; some come twice."""
    return shuffled_shards(mix_sources(docs, [3, 1, 2])).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; results lie in the checkpoint folder, or else the warehouse."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{shared.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
