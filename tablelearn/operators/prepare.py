"""Cleaning, de-duplication, encoding and feature preparation.

Every operator is a plain DataFrame transformation: it takes column names as
arguments, knows nothing about the meaning of the rows and leaves the plan
to the optimizer.  Anything learned from data (levels, means, deviations) is
learned by an aggregation whose result is model-sized.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.running import number_rows

# Pattern for leading or trailing white space.
EDGE_SPACE = r"^\s+|\s+$"


def latest_versions(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order`` value.

    Exact repeats collapse automatically.  The work is one aggregate of
    ``max(struct(order, ...))``: partial aggregation runs before the shuffle,
    so a key that holds a large share of the rows costs one row per map task,
    not one sorted group.  Rows that tie on ``order`` resolve to the greatest
    whole row, which keeps the choice deterministic.
    """
    others = [c for c in df.columns if c not in (key, order)]
    agg = df.groupBy(key).agg(F.max(F.struct(order, *others)).alias("_latest"))
    return agg.select(
        *[F.col(key) if c == key else F.col(f"_latest.{c}").alias(c) for c in df.columns]
    )


def nan_to_null(col: str) -> Column:
    """A double column with NaN replaced by NULL."""
    return F.nanvl(F.col(col), F.lit(None).cast("double"))


def trim_space(col: str) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(F.col(col), EDGE_SPACE, "")


def normalise_category(col: str, allowed: Sequence[str], case: str = "lower") -> Column:
    """Trim and fold case; values outside ``allowed`` become NULL."""
    folded = F.lower(trim_space(col)) if case == "lower" else F.upper(trim_space(col))
    return F.when(folded.isin(list(allowed)), folded)


def empty_to_null(col: str) -> Column:
    return F.when(F.col(col) != "", F.col(col))


# Normalisation of each curated column (columns not listed are copied unchanged).
def _normalised(col: str) -> Column:
    rules = {
        "name": lambda: trim_space("name"),
        "sex": lambda: normalise_category("sex", ["male", "female"], "lower"),
        "age": lambda: nan_to_null("age"),
        "fare": lambda: nan_to_null("fare"),
        "cabin": lambda: empty_to_null("cabin"),
        "embarked": lambda: normalise_category("embarked", ["S", "C", "Q"], "upper"),
    }
    return (rules[col]() if col in rules else F.col(col)).alias(col)


def curate_passengers(manifest: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest version of every passenger with normalised categories.

    Per ``passenger_id`` the row with the greatest ``recorded_at`` wins;
    names are trimmed; sex becomes ``male``/``female`` or NULL; the port
    becomes ``S``/``C``/``Q`` or NULL; NaN ages and fares become NULL and an
    empty cabin becomes NULL.  ``columns`` limits the result (and the scan)
    to the columns a job needs; the version kept is the same unless two
    different rows share the greatest ``recorded_at``.
    """
    if columns is not None:
        wanted = [c for c in manifest.columns if c in set(columns) | {"passenger_id", "recorded_at"}]
        manifest = manifest.select(*wanted)
    latest = latest_versions(manifest, "passenger_id", "recorded_at")
    return latest.select(*[_normalised(c) for c in manifest.columns])


def curation_counts(manifest: DataFrame) -> DataFrame:
    """One row: input rows, exact repeats removed, superseded versions removed.

    Computed as a chain of partially aggregated group-bys (distinct rows with
    their multiplicity, then versions per passenger, then totals).
    """
    multiplicity = manifest.groupBy(*manifest.columns).agg(F.count(F.lit(1)).alias("_mult"))
    per_key = multiplicity.groupBy("passenger_id").agg(
        F.sum("_mult").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    totals = per_key.agg(
        F.sum("_rows").alias("input_rows"),
        F.sum("_versions").alias("_distinct"),
        F.count(F.lit(1)).alias("passengers"),
    )
    return totals.select(
        F.coalesce("input_rows", F.lit(0)).cast("bigint").alias("input_rows"),
        F.coalesce(F.col("input_rows") - F.col("_distinct"), F.lit(0)).cast("bigint").alias("exact_repeats"),
        F.coalesce(F.col("_distinct") - F.col("passengers"), F.lit(0)).cast("bigint").alias("superseded"),
        F.col("passengers").cast("bigint"),
    )


def encode_mapping(col: str, mapping: Mapping, default=None) -> Column:
    """Explicit dictionary coding; unknown values (and NULL) give ``default``."""
    expr = None
    for level, code in mapping.items():
        cond = F.col(col) == F.lit(level)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    if default is not None:
        expr = expr.otherwise(F.lit(default))
    return expr


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs column by column with fixed defaults."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def level_table(df: DataFrame, columns: Sequence[str], null_as: Mapping[str, str] | None = None) -> DataFrame:
    """Level dictionary: ``(column_name, level, code, n)``, codes from 1 by sorted level.

    Levels sort by code point (binary string order).  A column listed in
    ``null_as`` reads NULL as that level; other columns drop NULL.  All columns
    are counted in one aggregate, and the distinct levels are numbered range by range.
    """
    null_as = null_as or {}
    values = [F.struct(F.lit(c).alias("column_name"),
                       F.coalesce(F.col(c).cast("string"), F.lit(null_as.get(c))).alias("level")) for c in columns]
    counts = (df.select(F.inline(F.array(*values))).where("level is not null")
              .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n")))
    numbered = number_rows(counts, ["level"], ["column_name"], "code")
    return numbered.select("column_name", "level", F.col("code").cast("int").alias("code"), "n")


def apply_levels(df: DataFrame, col: str, levels: DataFrame, null_as: str | None = None,
                 missing_code: int | None = None, out: str | None = None) -> DataFrame:
    """Replace ``col`` by its code from a level table made by :func:`level_table`.

    The level table has one row per distinct level.  Spark broadcasts it if its
    bytes allow; otherwise adaptive execution splits a level that most rows share.
    """
    out = out or col
    key = F.col(col).cast("string")
    if null_as is not None:
        key = F.coalesce(key, F.lit(null_as))
    codes = levels.where(F.col("column_name") == col).select(
        F.col("level").alias(f"_lvl_{col}"), F.col("code").alias(f"_code_{col}")
    )
    joined = df.withColumn(f"_key_{col}", key).join(codes, F.col(f"_key_{col}") == F.col(f"_lvl_{col}"), "left")
    code = F.col(f"_code_{col}")
    if missing_code is not None:
        code = F.coalesce(code, F.lit(missing_code))
    return joined.withColumn(out, code.cast("int")).drop(f"_key_{col}", f"_lvl_{col}", f"_code_{col}")


def fit_standardizer(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and sample deviation of each column over ``train`` (one aggregate row)."""
    row = train.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
        *[F.stddev_samp(c).alias(f"s_{i}") for i, c in enumerate(cols)],
    ).first()
    return {c: (row[f"m_{i}"], row[f"s_{i}"]) for i, c in enumerate(cols)}


def standardized(col: str, mean, sd) -> Column:
    """(x - mean) / sd with literal statistics; NULL when sd is 0 or unknown."""
    if mean is None or sd is None or sd == 0:
        return F.lit(None).cast("double")
    return (F.col(col).cast("double") - F.lit(float(mean))) / F.lit(float(sd))


def standardize(df: DataFrame, train: DataFrame, cols: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Scale columns by the mean and sample deviation learned from ``train``."""
    stats = fit_standardizer(train, cols)
    return df.withColumns({f"{c}{suffix}": standardized(c, *stats[c]) for c in cols})


def assemble_array(cols: Sequence[str]) -> Column:
    """Ordered feature array of doubles."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def fold_standardizers(df: DataFrame, cols: Sequence[str], fold_col: str, folds: int) -> dict:
    """Mean and sample deviation of ``cols`` over every fold's complement and over all rows.

    One aggregation of per-fold counts, sums and sums of squares; the
    complement statistics of each fold follow by subtraction.  Returns
    ``{fold: (means, sds)}`` with the key ``None`` for all rows.
    """
    import math

    rows = df.groupBy(fold_col).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(F.col(c).cast("double")).alias(f"_s{j}") for j, c in enumerate(cols)],
        *[F.sum(F.col(c).cast("double") ** 2).alias(f"_q{j}") for j, c in enumerate(cols)]).collect()

    def stats(selected):
        n = sum(r["_n"] for r in selected)
        means, sds = [], []
        for j in range(len(cols)):
            s = sum(r[f"_s{j}"] or 0.0 for r in selected)
            q = sum(r[f"_q{j}"] or 0.0 for r in selected)
            m = s / n if n else 0.0
            means.append(m)
            sds.append(math.sqrt(max(q - n * m * m, 0.0) / (n - 1)) if n > 1 else 0.0)
        return means, [sd if sd > 0 else 1.0 for sd in sds]

    out = {f: stats([r for r in rows if r[fold_col] != f]) for f in range(folds)}
    out[None] = stats(rows)
    return out
