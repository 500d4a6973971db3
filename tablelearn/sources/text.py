"""Parsing raw text lines into typed records, with a quarantine for bad lines.

Both parsers are column expressions (regular expressions and higher-order
array functions), so they run inside the JVM on any number of lines and
never call Python per row.  Each returns the accepted rows, the quarantined
lines with a reason, and the skipped lines (blank lines and headers), and
every input line lands in exactly one of the three.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field: runs without commas or quotes, and quoted runs; a doubled quote ends one run and begins the next.
# Possessive, so that long fields need no backtracking.
CSV_FIELD = r'(?:[^,"]*+(?:"[^"]*+"[^,"]*+)*+)'
CSV_LINE = rf"^{CSV_FIELD}(?:,{CSV_FIELD})*+$"
# Fields of a line with one more comma in front, so that an empty first field is found too.
CSV_FIELDS = rf",({CSV_FIELD})"
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


@dataclass
class Parsed:
    """Accepted rows, quarantined lines and skipped lines, plus ``lines``: every
    input line once with ``status`` ('accepted', 'quarantined', 'skipped') and
    ``reason``.  Writing ``lines`` partitioned by status parses each line once;
    filtering the three parts separately lets the optimiser copy the parse
    into each filter."""

    accepted: DataFrame
    quarantined: DataFrame
    skipped: DataFrame
    lines: DataFrame


def strip_cr(col: str) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(F.col(col), r"\r\z", "")


def unquoted(field: Column) -> Column:
    """A CSV field without the quotes around it; doubled quotes inside become single ones."""
    inside = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(field.startswith('"') & (F.length(field) >= 2), inside).otherwise(field)


def decimal_or_null(text: Column) -> tuple[Column, Column]:
    """(value, ok): empty text is NULL and ok; one comma counts as a decimal point."""
    commaed = F.when((F.length(text) - F.length(F.regexp_replace(text, ",", "")) == 1)
                     & ~text.contains("."), F.regexp_replace(text, ",", ".")).otherwise(text)
    ok = (text == "") | commaed.rlike(DECIMAL)
    value = F.when(text != "", commaed.try_cast("double"))
    return value, ok


def parse_csv_lines(lines: DataFrame, header: str, columns: Sequence[tuple[str, str]],
                    line_col: str = "line", keep: Sequence[str] = ()) -> Parsed:
    """Parse comma-separated lines into ``columns`` ((name, kind), kind one of
    'int', 'bigint', 'decimal', 'text').

    Lines equal to ``header`` ignoring case, and empty lines, are skipped.  A
    line is accepted when it matches the CSV grammar (balanced, well-placed
    quotes), has exactly ``len(columns)`` fields, integers parse as integers
    and decimals are empty or decimal numbers (a single comma counts as the
    decimal point).  Text fields are kept exactly as written.
    """
    keep = list(keep)
    t = lines.withColumn("_line", strip_cr(line_col))
    skip = (t["_line"] == "") | (F.lower(t["_line"]) == F.lower(F.lit(header)))
    skipped = t.where(skip).select(*keep, F.when(t["_line"] == "", "blank").otherwise("header").alias("reason"))
    body = t.where(~skip)
    n = len(columns)
    body = body.select(*keep, F.regexp_extract_all(F.concat(F.lit(","), "_line"), F.lit(CSV_FIELDS), 1).alias("_fields"),
                       F.col("_line").rlike(CSV_LINE).alias("_grammar"))
    # one column per field, unquoted with plain (code-generated) expressions
    raw = [F.try_element_at("_fields", F.lit(i + 1)) for i in range(n)]
    body = body.select(*keep, "_grammar", F.size("_fields").alias("_n"), *[r.alias(f"_r{i}") for i, r in enumerate(raw)])
    body = body.select(*keep, "_grammar", "_n", *[
        F.when(F.col(f"_r{i}").startswith('"') & (F.length(f"_r{i}") >= 2),
               F.regexp_replace(F.substring(f"_r{i}", F.lit(2), F.length(f"_r{i}") - 2), '""', '"'))
        .otherwise(F.col(f"_r{i}")).alias(f"_t{i}") for i in range(n)])
    values = {}
    checks = []
    for i, (name, kind) in enumerate(columns):
        field = F.col(f"_t{i}")
        if kind in ("int", "bigint"):
            values[name] = field.try_cast(kind)
            checks.append((field.rlike(INTEGER) & values[name].isNotNull(), f"bad_{name}"))
        elif kind == "decimal":
            value, ok = decimal_or_null(field)
            values[name] = value
            checks.append((ok & (value.isNotNull() | (field == "")), f"bad_{name}"))
        else:
            values[name] = field
    body = body.select(*keep, "_grammar", "_n", *[v.alias(k) for k, v in values.items()],
                       *[F.coalesce(ok, F.lit(False)).alias(f"_ok{j}") for j, (ok, _) in enumerate(checks)])
    reason = F.when(~F.col("_grammar"), "unbalanced_quotes").when(F.col("_n") != n, "field_count")
    for j, (_, why) in enumerate(checks):
        reason = reason.when(~F.col(f"_ok{j}"), why)
    judged = body.select(*keep, *values.keys(), reason.alias("reason"))
    accepted = judged.where(F.col("reason").isNull()).drop("reason")
    quarantined = judged.where(F.col("reason").isNotNull()).select(*keep, "reason")
    everything = _all_lines(judged, skipped, keep, list(values))
    return Parsed(accepted, quarantined, skipped, everything)


def parse_libsvm_lines(lines: DataFrame, n_features: int, line_col: str = "line",
                       keep: Sequence[str] = ()) -> Parsed:
    """Parse 'label index:value ...' lines (1-based, strictly ascending indices).

    Trailing carriage returns and outer blanks are removed and blank lines
    skipped; tokens are split on runs of blanks.  The features become a dense
    array of ``n_features`` doubles, omitted indices 0.0.
    """
    keep = list(keep)
    t = lines.withColumn("_line", F.regexp_replace(strip_cr(line_col), r"^[ \t]+|[ \t]+$", ""))
    skipped = t.where(F.col("_line") == "").select(*keep, F.lit("blank").alias("reason"))
    body = t.where(F.col("_line") != "").withColumn("_tok", F.split("_line", r"[ \t]+"))
    pairs = F.slice("_tok", 2, F.greatest(F.size("_tok") - 1, F.lit(0)))
    body = body.withColumn("_pairs", pairs)
    pair_ok = F.forall("_pairs", lambda p: p.rlike(r"^[0-9]+:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"))
    idx = F.transform("_pairs", lambda p: F.substring_index(p, ":", 1).try_cast("int"))
    vals = F.transform("_pairs", lambda p: F.substring_index(p, ":", -1).try_cast("double"))
    body = body.withColumn("_idx", idx).withColumn("_vals", vals)
    in_range = F.forall("_idx", lambda i: i.isNotNull() & (i >= 1) & (i <= n_features))
    ascending = F.when(F.size("_idx") <= 1, F.lit(True)).otherwise(
        F.forall(F.sequence(F.lit(1), F.size("_idx") - 1),
                 lambda k: F.try_element_at("_idx", k) < F.try_element_at("_idx", k + 1)))
    label = F.try_element_at("_tok", F.lit(1))
    reason = (F.when(~label.rlike(NUMBER), "bad_label")
              .when(~pair_ok, "bad_token")
              .when(~in_range, "index_range")
              .when(~ascending, "index_order"))
    positions = F.map_from_arrays("_idx", "_vals")
    dense = F.transform(F.sequence(F.lit(1), F.lit(n_features)),
                        lambda k: F.coalesce(F.try_element_at(positions, k), F.lit(0.0)))
    dense = F.when(reason.isNull(), dense)
    judged = body.select(*keep, label.try_cast("double").alias("label"), dense.alias("features"),
                         reason.alias("reason"))
    accepted = judged.where(F.col("reason").isNull()).drop("reason")
    quarantined = judged.where(F.col("reason").isNotNull()).select(*keep, "reason")
    everything = _all_lines(judged, skipped, keep, ["label", "features"])
    return Parsed(accepted, quarantined, skipped, everything)


def _all_lines(judged: DataFrame, skipped: DataFrame, keep: list[str], values: list[str]) -> DataFrame:
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    parsed = judged.withColumn("status", status)
    blanks = skipped.select(*keep, *[F.lit(None).cast(judged.schema[v].dataType).alias(v) for v in values],
                            "reason", F.lit("skipped").alias("status"))
    return parsed.unionByName(blanks)
