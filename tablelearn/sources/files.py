"""CSV, delimited and LIBSVM files: readers and writers.

Writers produce one folder of part files per table, written in parallel by
the executors; readers take an explicit schema by default so no pass over
the data is spent on inference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             header: bool = True, infer: bool = False, sep: str = ",",
             null_tokens: Sequence[str] = (), mode: str = "PERMISSIVE") -> DataFrame:
    """CSV with RFC-4180 quoting (doubled quotes inside quoted fields).

    With ``schema`` the file is read by position into those columns; without
    one, columns are strings unless ``infer`` asks for a typing pass.
    ``null_tokens`` are read as NULL (the first through the reader, the rest
    by replacement).  ``mode="DROPMALFORMED"`` drops rows that do not parse.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("quote", '"') \
        .option("escape", '"').option("mode", mode)
    if null_tokens:
        reader = reader.option("nullValue", null_tokens[0])
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    for token in null_tokens[1:]:
        df = df.select(*[F.when(F.col(c).cast("string") != token, F.col(c)).alias(c) for c in df.columns])
    return df


def write_csv(df: DataFrame, path: str, quote_all: bool = True, header: bool = True,
              sep: str = ",") -> str:
    """Write a CSV folder (header row, strings quoted when ``quote_all``).

    The folder must not exist yet: writers never replace existing data.
    """
    (df.write.option("header", header).option("quoteAll", quote_all)
       .option("sep", sep).option("escape", '"').csv(path))
    return path


def write_delimited(df: DataFrame, path: str, sep: str = " ") -> str:
    """Write values separated by ``sep``, without header or quoting."""
    df.write.option("header", False).option("sep", sep).csv(path)
    return path


def write_predictions(scored: DataFrame, path: str, key: str, prediction: str,
                      names: tuple[str, str] = ("PassengerId", "Survived")) -> str:
    """Write key and predicted class as a CSV folder with the given header names."""
    out = scored.select(F.col(key).alias(names[0]), F.col(prediction).cast("int").alias(names[1]))
    return write_csv(out, path, quote_all=False)


def drop_header_lines(lines: DataFrame, header: str, col: str = "value") -> DataFrame:
    """Remove every line equal to ``header`` ignoring case (repeated headers included)."""
    return lines.where(F.lower(F.col(col)) != F.lower(F.lit(header)))
