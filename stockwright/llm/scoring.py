"""Scores for whole texts, added to a table of documents."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockwright.llm.words import slices


def add_scores(docs: DataFrame, score: Callable[[pa.Array], list], kinds: dict[str, str]) -> DataFrame:
    """Add the columns that score computes from a column of texts; kinds names them and their types.

    Columns of docs with those names are replaced, all others stay as they are.
    Each text travels to Python once, in slices of bounded size.
    """
    names = [c for c in docs.columns if c not in kinds]
    others = F.struct(*[F.col(f"`{c}`") for c in names if c != "text"])
    rows = docs.select(others.alias("kept"), F.col("text").cast("string").alias("text"))
    schema = StructType(list(rows.schema.fields))
    for name, kind in kinds.items():
        schema.add(name, kind)

    def add(batches):
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, score(part.column("text")))], ["kept", "text", *kinds])

    return rows.mapInArrow(add, schema).select(*[F.col("text" if c == "text" else f"kept.`{c}`") for c in names], *kinds)
