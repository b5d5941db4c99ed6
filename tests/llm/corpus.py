"""Synthetic documents for the corpus tests, with words built from random syllables."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ñe öl".split()
)

# Internal and output column names used by the operators, plus one that needs quoting.
_CONFLICTING_COLUMNS = (
    "id row node root key tie size draw queue site page lines places digest payload group tile count weight target"
    " position block copies score spans sketch start offset kept a.b"
).split()


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def prose(num_words: int, seed: int) -> str:
    """Generate ``num_words`` random words, split into sentences and paragraphs."""
    separators = random.Random(seed).choices(
        [" ", ", ", ". ", ".\n"], [85, 5, 8, 2], k=num_words
    )
    return "".join(
        word + sep for word, sep in zip(words(num_words, seed), separators)
    ).rstrip()


def table(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = DOCUMENTS_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with null."""
    struct = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(arrow_table, struct).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in _CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))


EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n", None),
    (None, prose(40, 1), "b"),
    (5, prose(60, 2), "b"),
    (5, prose(60, 2), "b"),
    (6, prose(50, 3), None),
    (6, prose(55, 4), "a"),
    (-(2**63), "solo", "b"),
    (2**63 - 1, prose(60_000, 5), "a"),
    (9, "x" * 50_000, "b"),
    (10, "日本語のテキスト 🙂 İß\x00end", "a"),
]
