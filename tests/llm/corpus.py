"""DataFrame builders and synthetic text generators for the corpus tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.plans import initial_plan

_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "vas", "é", "po", "shi", "dar", "ne", "qu"]


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, num_sentences: int) -> str:
    return " ".join(
        " ".join(words(rng, rng.randint(3, 12))).capitalize() + "."
        for _ in range(num_sentences)
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = initial_plan(df)
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
