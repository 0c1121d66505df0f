"""Helpers for the corpus tests. All texts here, including the deliberately garbled ones, are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "two words",
    "  leading, trailing   and" + " " * 40 + "inner spaces  ",
    "line\nbreaks \n\n and\ttabs\x00\x1c\x1f \x7f end",
    "it's 12,345.6 o'clock; we'll see!!! ?!",
    "Ünïcödé ΟΔΟΣ İß é ́x ﬁ 漢字かな 😀 👩‍👧",
    "wide  spaces  　 of\u0085 many  kinds  ﻿",
    "marker▁inside ▁ ▁▁twice▁",
    "<s> <unk> </s> <|endoftext|> a<|startoftext|>b",
    "unbroken" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_NAMES = (
    *(
        "node",
        "salt",
        "row_key",
        "edits",
        "edited",
        "leaks",
        "found",
        "strength",
        "score",
        "quality",
        "bin",
        "count",
    ),
    *(
        "label",
        "smallest",
        "component",
        "rank",
        "_rank",
        "draw",
        "chunk",
        "digest",
        "payload",
        "page",
        "vector",
        "ids",
    ),
)


def table(
    spark: SparkSession, schema_ddl: str, records: Iterable[Sequence]
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], schema
    )
    return spark.createDataFrame(arrow_table, schema_ddl)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential ids starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_NAMES})


def values(df: DataFrame, column) -> list:
    """Collect one column's values, ordered by `doc_id`."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    ]


def generate_prose(
    seed: int, word_count: int, syllables: str = "th er an in ou ing ed on"
) -> str:
    """Generate sentences of random pseudo-words, four sentences per line."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(word_count)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, word_count, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def reference_components(count: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node id in the connected component of each of `count` nodes."""
    components = [{node} for node in range(count)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]
