"""Curation, preparation and profiling of the passenger manifest.

``manifest`` holds raw passenger records: repeated rows, later corrected
versions of a passenger, and dirty categories.  Every job here starts from
the curated view (latest version per passenger, normalised categories) and
prepares it for the model jobs: complete feature rows, encodings, splits,
folds and profiles.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import prepare as P
from tablelearn.operators import profile as R
from tablelearn.operators import split as S
from tablelearn.session import work_dir
from tablelearn.sources import files
from tablelearn.sources.tables import read_table

KEY = "passenger_id"
CORE_FEATURES = ["pclass", "male", "age", "fare"]
NUMERIC_COLUMNS = ["pclass", "age", "sibsp", "parch", "fare"]
# Seeded hash salts and shares used by the jobs.
TEST_SEED, TEST_PERCENT = 43, 28
# Port and sex defaults for rows that miss them.
DEFAULTS = {"age": 30.0, "embarked": "C", "fare": 151.5, "parch": 0}
# Explicit codes: sex female 1, male 2 (0 otherwise); port S 0, C 1, Q 2.
SEX_CODES = {"female": 1, "male": 2}
PORT_CODES = {"S": 0, "C": 1, "Q": 2}


def curated(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Latest version of every passenger with normalised categories (optionally
    only ``columns`` besides the key and ``recorded_at``, so scans stay narrow)."""
    return P.curate_passengers(read_table(spark, source_dir, "manifest"), columns)


# Raw columns the complete core rows are built from.
CORE_SOURCE_COLUMNS = ["survived", "pclass", "sex", "age", "fare", "sibsp", "parch"]


def core_rows(cur: DataFrame) -> DataFrame:
    """Labelled passengers with class, sex, age and fare known, with the split."""
    complete = cur.where(F.col("survived").isNotNull() & F.col("pclass").isNotNull()
                         & F.col("sex").isNotNull() & F.col("age").isNotNull() & F.col("fare").isNotNull())
    return complete.select(
        KEY, "survived", "pclass", (F.col("sex") == "male").cast("int").alias("male"),
        "age", "fare", "sibsp", "parch",
        S.split_by_share(KEY, TEST_SEED, TEST_PERCENT).alias("split"))


def complete_core(spark: SparkSession, source_dir: str) -> DataFrame:
    return core_rows(curated(spark, source_dir, CORE_SOURCE_COLUMNS))


def _h(salt, key: str = KEY) -> str:
    """The seeded key hash as DuckDB SQL."""
    return f"('0x' || substr(md5('{salt}:' || {key}::VARCHAR), 1, 8))::BIGINT"


_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
CURATED_CTE = f"""latest AS (
  SELECT * FROM manifest
  QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at DESC,
    survived DESC NULLS LAST, pclass DESC NULLS LAST, name DESC NULLS LAST, sex DESC NULLS LAST,
    age DESC NULLS LAST, sibsp DESC NULLS LAST, parch DESC NULLS LAST, ticket DESC NULLS LAST,
    fare DESC NULLS LAST, cabin DESC NULLS LAST, embarked DESC NULLS LAST,
    sailing_id DESC NULLS LAST, boarded_at DESC NULLS LAST) = 1),
curated AS (
  SELECT passenger_id, survived, pclass, {_TRIM.format(c="name")} AS name,
    CASE WHEN lower({_TRIM.format(c="sex")}) IN ('male', 'female') THEN lower({_TRIM.format(c="sex")}) END AS sex,
    CASE WHEN isnan(age) THEN NULL ELSE age END AS age, sibsp, parch, ticket,
    CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare,
    CASE WHEN cabin = '' THEN NULL ELSE cabin END AS cabin,
    CASE WHEN upper({_TRIM.format(c="embarked")}) IN ('S', 'C', 'Q') THEN upper({_TRIM.format(c="embarked")}) END AS embarked,
    sailing_id, boarded_at, recorded_at
  FROM latest)"""

CORE_CTE = f"""{CURATED_CTE},
core AS (
  SELECT passenger_id, survived, pclass, (sex = 'male')::INTEGER AS male, age, fare, sibsp, parch,
         CASE WHEN {_h(43)} % 100 < 28 THEN 'test' ELSE 'train' END AS split
  FROM curated
  WHERE survived IS NOT NULL AND pclass IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
    AND fare IS NOT NULL)"""


def curate_manifest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the curated passenger table and a curation report; return the table.

    The table is written as Parquet under ``out_dir/curated`` and read back, so
    later steps start from the written files.  ``out_dir/curation_report``
    holds the counts of exact repeats and superseded versions removed.
    """
    out_dir = out_dir or work_dir(spark, "curate_manifest")
    manifest = read_table(spark, source_dir, "manifest")
    table = os.path.join(out_dir, "curated")
    P.curate_passengers(manifest).write.parquet(table)
    P.curation_counts(manifest).write.parquet(os.path.join(out_dir, "curation_report"))
    return spark.read.parquet(table)


CURATE_MANIFEST_SQL = f"WITH {CURATED_CTE} SELECT * FROM curated"


def complete_core_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled, complete core feature rows with their train/test split."""
    return complete_core(spark, source_dir)


COMPLETE_CORE_ROWS_SQL = f"WITH {CORE_CTE} SELECT * FROM core"


def export_splits(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write train and test CSV folders (header, id first, strings quoted) and a
    space-separated numeric copy; return the rows read back from the CSV folders."""
    out_dir = out_dir or work_dir(spark, "export_splits")
    core = complete_core(spark, source_dir).select(
        "split", KEY, "survived", "pclass",
        F.when(F.col("male") == 1, "male").otherwise("female").alias("sex"), "age", "fare", "male").cache()
    schema = "passenger_id bigint, survived int, pclass int, sex string, age double, fare double"
    back = []
    for part in ("train", "test"):
        rows = core.where(F.col("split") == part)
        path = files.write_csv(rows.select(KEY, "survived", "pclass", "sex", "age", "fare"),
                               os.path.join(out_dir, part))
        files.write_delimited(rows.select(KEY, "survived", "pclass", "male", "age", "fare"),
                              os.path.join(out_dir, f"{part}_numeric"))
        back.append(files.read_csv(spark, path, schema=schema).withColumn("split", F.lit(part)))
    core.unpersist()
    return back[0].unionByName(back[1]).select("split", KEY, "survived", "pclass", "sex", "age", "fare")


EXPORT_SPLITS_SQL = f"""WITH {CORE_CTE}
SELECT split, passenger_id, survived, pclass, CASE WHEN male = 1 THEN 'male' ELSE 'female' END AS sex, age, fare
FROM core"""


def fill_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing age 30, port C, fare 151.5 and parch 0 on the curated passengers."""
    cur = curated(spark, source_dir, ["age", "embarked", "fare", "parch"])
    return P.fill_defaults(cur.select(KEY, "age", "embarked", "fare", "parch"), DEFAULTS)


FILL_DEFAULTS_SQL = f"""WITH {CURATED_CTE}
SELECT passenger_id, coalesce(age, 30.0) AS age, coalesce(embarked, 'C') AS embarked,
       coalesce(fare, 151.5) AS fare, coalesce(parch, 0) AS parch FROM curated"""


def encode_mapping(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sex coded female 1, male 2, else 0; port coded S 0, C 1, Q 2, else NULL.

    The passengers whose port has no code are written to ``out_dir/unknown_ports``."""
    out_dir = out_dir or work_dir(spark, "encode_mapping")
    cur = curated(spark, source_dir, ["sex", "embarked"])
    coded = cur.select(KEY, P.encode_mapping("sex", SEX_CODES, default=0).cast("int").alias("sex_code"),
                       P.encode_mapping("embarked", PORT_CODES).cast("int").alias("embarked_code"))
    coded.where("embarked_code is null").select(KEY).write.parquet(os.path.join(out_dir, "unknown_ports"))
    return coded


ENCODE_MAPPING_SQL = f"""WITH {CURATED_CTE}
SELECT passenger_id, CASE sex WHEN 'female' THEN 1 WHEN 'male' THEN 2 ELSE 0 END AS sex_code,
       CASE embarked WHEN 'S' THEN 0 WHEN 'C' THEN 1 WHEN 'Q' THEN 2 END AS embarked_code FROM curated"""


# Levels of the dummy-coded columns; the first of each is the baseline and has no column.
DUMMY_LEVELS = {"pclass": ["1", "2", "3"], "sex": ["female", "male"], "embarked": ["C", "Q", "S"]}


def design_matrix(df: DataFrame, label: str, levels: dict[str, list[str]], numeric: list[str]) -> DataFrame:
    """Dummy-code the columns in ``levels``, whose first level is the baseline.

    Every other level gets a 0/1 column named ``<column>_<level>`` in lower
    case, whether or not the data holds it.
    """
    dummies = [(F.col(c).cast("string") == level).cast("int").alias(f"{c}_{level.lower()}")
               for c, known in levels.items() for level in known[1:]]
    return df.select(KEY, F.col(label).alias("label"), *dummies, *numeric)


def design_matrix_dummies(spark: SparkSession, source_dir: str) -> DataFrame:
    """survived ~ class + sex + port + age + fare, categories dummy-coded."""
    columns = ["survived", *DUMMY_LEVELS, "age", "fare"]
    complete = curated(spark, source_dir, columns).dropna(subset=columns)
    return design_matrix(complete, "survived", DUMMY_LEVELS, ["age", "fare"])


DESIGN_MATRIX_DUMMIES_SQL = f"""WITH {CURATED_CTE}
SELECT passenger_id, survived AS label, (pclass = 2)::INTEGER AS pclass_2, (pclass = 3)::INTEGER AS pclass_3,
       (sex = 'male')::INTEGER AS sex_male, (embarked = 'Q')::INTEGER AS embarked_q,
       (embarked = 'S')::INTEGER AS embarked_s, age, fare
FROM curated WHERE survived IS NOT NULL AND pclass IS NOT NULL AND sex IS NOT NULL AND embarked IS NOT NULL
  AND age IS NOT NULL AND fare IS NOT NULL"""


def standardize_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Core features scaled by the training rows' mean and sample deviation."""
    core = complete_core(spark, source_dir).cache()
    out = P.standardize(core, core.where(F.col("split") == "train"), CORE_FEATURES)
    return out.select(KEY, "split", *[f"{c}_z" for c in CORE_FEATURES])


STANDARDIZE_FEATURES_SQL = f"""WITH {CORE_CTE},
s AS (SELECT avg(pclass) mp, stddev_samp(pclass) sp, avg(male) mm, stddev_samp(male) sm,
             avg(age) ma, stddev_samp(age) sa, avg(fare) mf, stddev_samp(fare) sf
      FROM core WHERE split = 'train')
SELECT passenger_id, split,
  CASE WHEN sp <> 0 THEN (pclass - mp) / sp END AS pclass_z, CASE WHEN sm <> 0 THEN (male - mm) / sm END AS male_z,
  CASE WHEN sa <> 0 THEN (age - ma) / sa END AS age_z, CASE WHEN sf <> 0 THEN (fare - mf) / sf END AS fare_z
FROM core, s"""


def assemble_feature_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label as double and the ordered feature array [pclass, male, age, fare]."""
    core = complete_core(spark, source_dir)
    return core.select(KEY, F.col("survived").cast("double").alias("label"),
                       P.assemble_array(CORE_FEATURES).alias("features"))


def split_exact_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exactly floor(m * 200 / 714) test rows, the smallest (H(43, id), id)."""
    core = complete_core(spark, source_dir).select(KEY).cache()
    m = core.count()
    n = m * 200 // 714
    return S.split_exact(core, KEY, TEST_SEED, n)


SPLIT_EXACT_COUNT_SQL = f"""WITH {CORE_CTE},
r AS (SELECT passenger_id, row_number() OVER (ORDER BY {_h(43)}, passenger_id) AS rk, count(*) OVER () AS m FROM core)
SELECT passenger_id, CASE WHEN rk <= m * 200 // 714 THEN 'test' ELSE 'train' END AS split FROM r"""


def split_by_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    """80/20 train/test shares by H(11, id) % 100 < 80."""
    core = complete_core(spark, source_dir)
    return core.select(KEY, S.split_weighted(KEY, 11, 80).alias("split"))


SPLIT_BY_WEIGHT_SQL = f"""WITH {CORE_CTE}
SELECT passenger_id, CASE WHEN {_h(11)} % 100 < 80 THEN 'train' ELSE 'test' END AS split FROM core"""


def sample_complement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded Bernoulli sample (H(11, id) % 1000 < 600) as train; test = the other
    rows whose feature tuple equals no sampled row's."""
    core = complete_core(spark, source_dir)
    out = S.sample_complement(core, KEY, 11, 600, ["survived", "pclass", "male", "age", "fare"])
    return out.select(KEY, "split")


SAMPLE_COMPLEMENT_SQL = f"""WITH {CORE_CTE},
m AS (SELECT *, {_h(11)} % 1000 < 600 AS sampled FROM core)
SELECT passenger_id, 'train' AS split FROM m WHERE sampled
UNION ALL
SELECT a.passenger_id, 'test' FROM m a WHERE NOT a.sampled AND NOT EXISTS (
  SELECT 1 FROM m b WHERE b.sampled AND b.survived = a.survived AND b.pclass = a.pclass AND b.male = a.male
    AND b.age = a.age AND b.fare = a.fare)"""


def assign_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five hash folds H('fold', id) % 5 over the training rows."""
    train = complete_core(spark, source_dir).where(F.col("split") == "train")
    return train.select(KEY, S.assign_folds(KEY, 5).alias("fold"))


ASSIGN_FOLDS_SQL = f"""WITH {CORE_CTE}
SELECT passenger_id, ({_h('fold')} % 5)::INTEGER AS fold FROM core WHERE split = 'train'"""


def leave_one_out(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop the row with the smallest (H('loo', id), id), then split."""
    core = complete_core(spark, source_dir).cache()
    return S.leave_one_out(core, KEY, "loo").select(KEY, "split")


LEAVE_ONE_OUT_SQL = f"""WITH {CORE_CTE},
r AS (SELECT *, row_number() OVER (ORDER BY {_h('loo')}, passenger_id) AS rk FROM core)
SELECT passenger_id, split FROM r WHERE rk > 1"""


def numeric_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, min, exact quartiles, mean and max of the numeric passenger columns."""
    return R.numeric_summary(curated(spark, source_dir, NUMERIC_COLUMNS), NUMERIC_COLUMNS)


NUMERIC_SUMMARY_SQL = f"WITH {CURATED_CTE} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, min({c})::DOUBLE AS min,
    quantile_cont({c}, 0.25)::DOUBLE AS q1, quantile_cont({c}, 0.5)::DOUBLE AS median,
    quantile_cont({c}, 0.75)::DOUBLE AS q3, avg({c})::DOUBLE AS mean, max({c})::DOUBLE AS max FROM curated"""
    for c in NUMERIC_COLUMNS)


def approx_numeric_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The numeric profile with sketch-based quartiles (rank error under 0.1%)."""
    return R.approx_numeric_summary(curated(spark, source_dir, NUMERIC_COLUMNS), NUMERIC_COLUMNS)


def level_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passengers per level of survived, pclass, sex and embarked (NULL a level)."""
    cols = ["survived", "pclass", "sex", "embarked"]
    return R.level_counts(curated(spark, source_dir, cols), cols)


LEVEL_COUNTS_SQL = f"WITH {CURATED_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c}::VARCHAR AS level, count(*) AS n FROM curated GROUP BY {c}"
    for c in ["survived", "pclass", "sex", "embarked"])


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column of the raw manifest (NaN counts for doubles)."""
    return R.null_counts(read_table(spark, source_dir, "manifest"))


_MANIFEST_COLUMNS = ["passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket",
                     "fare", "cabin", "embarked", "sailing_id", "boarded_at", "recorded_at"]
NULL_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
    count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in ('age', 'fare') else ''}) AS n_missing,
    count(*) AS n_rows FROM manifest""" for c in _MANIFEST_COLUMNS)


def split_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and positives per split of the complete core rows."""
    core = complete_core(spark, source_dir)
    return core.groupBy("split").agg(F.count(F.lit(1)).alias("n"),
                                     F.count_if(F.col("survived") == 1).alias("positives"))


SPLIT_SIZES_SQL = f"""WITH {CORE_CTE}
SELECT split, count(*) AS n, count(*) FILTER (WHERE survived = 1) AS positives FROM core GROUP BY split"""


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six curated passengers with the smallest key."""
    cols = [KEY, "survived", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare", "cabin",
            "embarked"]
    return R.preview(curated(spark, source_dir, cols).select(*cols), KEY, 6)


PREVIEW_ROWS_SQL = f"""WITH {CURATED_CTE}
SELECT passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked
FROM curated ORDER BY passenger_id LIMIT 6"""

# Columns coded by sorted level; NULL reads as the level '' for these two.
LEVEL_COLUMNS = ["sex", "embarked", "cabin"]
NULL_AS_EMPTY = {"embarked": "", "cabin": ""}
# Raw columns behind the all-numeric table.
ENCODED_SOURCE_COLUMNS = ["survived", *NUMERIC_COLUMNS, *LEVEL_COLUMNS]


def levels(cur: DataFrame) -> DataFrame:
    return P.level_table(cur, LEVEL_COLUMNS, NULL_AS_EMPTY)


def encode_levels_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Level dictionary of sex, port and cabin: codes from 1 by code-point order."""
    return levels(curated(spark, source_dir, LEVEL_COLUMNS))


ENCODE_LEVELS_TABLE_SQL = f"""WITH {CURATED_CTE},
l AS (SELECT 'sex' AS column_name, sex AS level FROM curated WHERE sex IS NOT NULL
      UNION ALL SELECT 'embarked', coalesce(embarked, '') FROM curated
      UNION ALL SELECT 'cabin', coalesce(cabin, '') FROM curated),
c AS (SELECT column_name, level, count(*) AS n FROM l GROUP BY ALL)
SELECT column_name, level,
       (row_number() OVER (PARTITION BY column_name ORDER BY level::BLOB))::INTEGER AS code, n FROM c"""


def full_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-numeric codes for labelled passengers; missing values become 0.

    The level dictionary has one row per level and is used once per coded
    column.  It is written first, so that its size is known when the joins are
    planned: next to a small one the passengers stay where they are, instead of
    meeting in the few tasks that the most frequent levels belong to.
    """
    cur = curated(spark, source_dir, ENCODED_SOURCE_COLUMNS)
    folder = work_dir(spark, "levels")
    levels(cur).write.parquet(folder)
    lv = spark.read.parquet(folder)
    labelled = cur.where(F.col("survived").isNotNull())
    coded = labelled
    for c in LEVEL_COLUMNS:
        coded = P.apply_levels(coded, c, lv, null_as=NULL_AS_EMPTY.get(c), missing_code=0)
    return coded.select(
        KEY, "survived", F.coalesce("pclass", F.lit(0)).cast("int").alias("pclass"),
        F.col("sex").cast("int"), F.coalesce("age", F.lit(0.0)).alias("age"), "sibsp", "parch",
        F.coalesce("fare", F.lit(0.0)).alias("fare"), F.col("cabin").cast("int"), F.col("embarked").cast("int"))


def encode_full_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled passengers as numeric codes, the layout the naive Bayes jobs read."""
    return full_numeric(spark, source_dir)


FULL_NUMERIC_CTE = f"""{CURATED_CTE},
l AS (SELECT 'sex' AS column_name, sex AS level FROM curated WHERE sex IS NOT NULL
      UNION ALL SELECT 'embarked', coalesce(embarked, '') FROM curated
      UNION ALL SELECT 'cabin', coalesce(cabin, '') FROM curated),
c AS (SELECT DISTINCT column_name, level FROM l),
lv AS (SELECT column_name, level, (row_number() OVER (PARTITION BY column_name ORDER BY level::BLOB))::INTEGER AS code FROM c),
enc AS (
  SELECT k.passenger_id, k.survived, coalesce(k.pclass, 0) AS pclass, coalesce(s.code, 0) AS sex,
         coalesce(k.age, 0.0) AS age, k.sibsp, k.parch, coalesce(k.fare, 0.0) AS fare,
         cb.code AS cabin, e.code AS embarked
  FROM curated k
  LEFT JOIN lv s ON s.column_name = 'sex' AND s.level = k.sex
  LEFT JOIN lv cb ON cb.column_name = 'cabin' AND cb.level = coalesce(k.cabin, '')
  LEFT JOIN lv e ON e.column_name = 'embarked' AND e.level = coalesce(k.embarked, '')
  WHERE k.survived IS NOT NULL)"""

ENCODE_FULL_NUMERIC_SQL = f"WITH {FULL_NUMERIC_CTE} SELECT * FROM enc"


def curation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: manifest rows, exact repeats removed, superseded versions removed
    and passengers kept by the curation."""
    return P.curation_counts(read_table(spark, source_dir, "manifest"))


CURATION_REPORT_SQL = """WITH d AS (SELECT DISTINCT * FROM manifest)
SELECT (SELECT count(*) FROM manifest) AS input_rows,
       (SELECT count(*) FROM manifest) - (SELECT count(*) FROM d) AS exact_repeats,
       (SELECT count(*) FROM d) - (SELECT count(DISTINCT passenger_id) FROM manifest) AS superseded,
       (SELECT count(DISTINCT passenger_id) FROM manifest) AS passengers"""


ASSEMBLE_FEATURE_VECTORS_SQL = f"""WITH {CORE_CTE}
SELECT passenger_id, survived::DOUBLE AS label, [pclass::DOUBLE, male::DOUBLE, age, fare] AS features FROM core"""
