"""Ingest raw uploaded lines: passenger CSV files and LIBSVM training files.

Each job writes the accepted records as a Parquet table, the quarantined
lines with their reason beside it, and returns the accepted records.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.prepare import normalise_category
from tablelearn.session import work_dir
from tablelearn.sources import text
from tablelearn.sources.tables import read_table

# Header of uploaded passenger files, and the twelve fields with their types.
MANIFEST_HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
MANIFEST_FIELDS = [
    ("passenger_id", "bigint"), ("survived", "int"), ("pclass", "int"), ("name", "text"),
    ("sex", "text"), ("age", "decimal"), ("sibsp", "int"), ("parch", "int"), ("ticket", "text"),
    ("fare", "decimal"), ("cabin", "text"), ("embarked", "text"),
]
# LIBSVM feature positions: 1 class, 2 male, 3 age, 4 sibsp, 5 parch, 6 fare.
LIBSVM_FEATURES = ["pclass", "male", "age", "sibsp", "parch", "fare"]


def parse_manifest_lines(spark: SparkSession, source_dir: str) -> text.Parsed:
    lines = read_table(spark, source_dir, "manifest_lines")
    return text.parse_csv_lines(lines, MANIFEST_HEADER, MANIFEST_FIELDS, keep=["line_id", "file_name", "line_no"])


def write_lines(parsed: text.Parsed, out_dir: str) -> str:
    """Write every line once, partitioned by status; each line is parsed once."""
    path = os.path.join(out_dir, "lines")
    parsed.lines.write.partitionBy("status").parquet(path)
    return path


def read_status(spark: SparkSession, path: str, status: str) -> DataFrame:
    """One part of a written line table (partition pruning reads only that folder)."""
    part = spark.read.parquet(path).where(F.col("status") == status).drop("status")
    return part.drop("reason") if status == "accepted" else part


def ingest_manifest_csv(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed twelve-field records from raw CSV lines; bad lines go to quarantine.

    The written table also holds each record's line number within its file."""
    out_dir = out_dir or work_dir(spark, "ingest_manifest_csv")
    path = write_lines(parse_manifest_lines(spark, source_dir), out_dir)
    return read_status(spark, path, "accepted").drop("line_no")


def core_from_uploads(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed core training table from uploaded CSV lines.

    Malformed records are dropped, empty fields are missing values, and records
    that miss a core feature or the label are left out.  ``out_dir/lines`` holds
    the typed lines by status, ``out_dir/counts`` the number of lines of each."""
    out_dir = out_dir or work_dir(spark, "core_from_uploads")
    fields = [(name, "text") for name, _ in MANIFEST_FIELDS]
    lines = text.parse_csv_lines(read_table(spark, source_dir, "manifest_lines"), MANIFEST_HEADER, fields, keep=["line_id"]).lines
    typed, malformed = {}, F.col("status") == "quarantined"
    for name, kind in MANIFEST_FIELDS:
        if kind != "text":
            field = F.when(F.col(name) != "", F.col(name))
            typed[name] = field.try_cast("double" if kind == "decimal" else kind)
            fits = field.rlike(text.DECIMAL if kind == "decimal" else text.INTEGER) & typed[name].isNotNull()
            malformed = malformed | field.isNotNull() & ~fits
    core = lines.select(
        "line_id", typed["passenger_id"].alias("passenger_id"), typed["survived"].alias("label"), typed["pclass"].alias("pclass"),
        (normalise_category("sex", ["male", "female"]) == "male").cast("int").alias("male"), typed["age"].alias("age"),
        typed["fare"].alias("fare"), F.when(F.col("status") == "skipped", "skipped").when(malformed, "malformed").alias("status"))
    complete = F.expr("label is not null and pclass is not null and male is not null and age is not null and fare is not null")
    core = core.withColumn("status", F.coalesce("status", F.when(complete, "kept").otherwise("incomplete")))
    path = os.path.join(out_dir, "lines")
    core.write.partitionBy("status").parquet(path)
    spark.read.parquet(path).groupBy("status").count().write.parquet(os.path.join(out_dir, "counts"))
    return read_status(spark, path, "kept")


def parse_libsvm(spark: SparkSession, source_dir: str) -> text.Parsed:
    lines = read_table(spark, source_dir, "libsvm_lines")
    return text.parse_libsvm_lines(lines, len(LIBSVM_FEATURES), keep=["line_id"])


def ingest_libsvm(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label and dense six-value feature array from sparse lines; bad lines quarantined."""
    out_dir = out_dir or work_dir(spark, "ingest_libsvm")
    path = write_lines(parse_libsvm(spark, source_dir), out_dir)
    return read_status(spark, path, "accepted")


def ingest_quarantine(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw CSV lines rejected by the passenger ingestion, with the reason."""
    out_dir = out_dir or work_dir(spark, "ingest_quarantine")
    path = write_lines(parse_manifest_lines(spark, source_dir), out_dir)
    rejected = read_status(spark, path, "quarantined").select("line_id", "file_name", "reason")
    lines = read_table(spark, source_dir, "manifest_lines").select("line_id", "file_name", "line")
    return rejected.join(lines, ["line_id", "file_name"]).select("line_id", "file_name", "line", "reason")


MISSING_MARKS = ["", "NA", "null", "None"]


def upload_column_types(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type of every column of each uploaded file, with the counts of missing, integer, decimal and other values.

    Headers, blank and malformed lines do not count.  The columns whose type
    differs between files are written.
    """
    out_dir = out_dir or work_dir(spark, "upload_column_types")
    names = MANIFEST_HEADER.split(",")
    lines = read_table(spark, source_dir, "manifest_lines").select("file_name", text.strip_cr("line").alias("line")).where("line != ''")
    cut = lines.where(F.col("line").rlike(text.CSV_LINE)).select(
        "file_name", F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(text.CSV_FIELDS), 1).alias("fields"))
    values = cut.where(F.size("fields") == len(names)).select("file_name", *[text.unquoted(F.col("fields")[i]).alias(f"v{i}") for i in range(len(names))])
    values = values.where(~F.lower("v0").isin("passengerid", "survived"))

    def kinds(value) -> dict:
        return {"n_missing": value.isin(MISSING_MARKS), "n_integer": value.rlike(r"^[+-]?[0-9]+\z"),
                "n_decimal": value.rlike(r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)\z")}

    counts = values.groupBy("file_name").agg(F.count("*").alias("n"), *[
        F.count_if(test).alias(f"{kind}{i}") for i in range(len(names)) for kind, test in kinds(F.col(f"v{i}")).items()])
    known = lambda i: [F.col(f"{kind}{i}") for kind in ("n_missing", "n_integer", "n_decimal")]
    columns = [F.struct(F.lit(name).alias("column_name"), known(i)[0].alias("n_missing"), known(i)[1].alias("n_integer"),
                        known(i)[2].alias("n_decimal"), (F.col("n") - sum(known(i))).alias("n_text")) for i, name in enumerate(names)]
    kind = F.when(F.col("n_text") > 0, "text").when(F.col("n_decimal") > 0, "decimal").when(F.col("n_integer") > 0, "integer")
    path = os.path.join(out_dir, "types")
    counts.select("file_name", F.inline(F.array(*columns))).withColumn("type", kind).write.parquet(path)
    types = spark.read.parquet(path)
    types.groupBy("column_name").agg(F.sort_array(F.collect_set("type")).alias("types")).where(F.size("types") > 1).write.parquet(
        os.path.join(out_dir, "differing"))
    return types
