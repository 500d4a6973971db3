"""Decision tree, random forest and gradient-boosted tree jobs.

Fitting is Spark ML's distributed histogram-based tree growth.  Scores are
read from the probability vector; reports are metric operators over the
scored test rows, written as tables beside the job's output.
"""

from __future__ import annotations

import math
import os

from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.hashing import key_hash
from tablelearn.functions.ratios import ratio
from tablelearn.models import trees as T
from tablelearn.models.binned_forest import forest_scores
from tablelearn.models.bounded_trees import fit_bounded_forest, left_out
from tablelearn.models.newton_boost import bin_of, candidate_thresholds
from tablelearn.operators import metrics as M
from tablelearn.operators.running import number_rows
from tablelearn.operators.split import assign_folds, split_by_share
from tablelearn.plans.passengers import CORE_FEATURES, DEFAULTS, KEY, complete_core, curated
from tablelearn.plans.run_reports import choose_cutoff, cutoff_errors
from tablelearn.session import work_dir
from tablelearn.sources import files


def _save(df: DataFrame, out_dir: str, name: str) -> None:
    df.write.parquet(os.path.join(out_dir, name))


def _group(df: DataFrame) -> DataFrame:
    return df.withColumn("_g", F.lit(0))


def _scored(model, test: DataFrame, label: str = "survived") -> DataFrame:
    out = model.transform(test)
    return out.select(KEY, F.col(label).cast("int").alias("label"),
                      T.class_one_probability().alias("probability"),
                      F.col("prediction").cast("int").alias("prediction"))


def _split(spark, source_dir):
    core = T.with_features(complete_core(spark, source_dir), CORE_FEATURES).cache()
    return core, core.where(F.col("split") == "train"), core.where(F.col("split") == "test")


def _report_counts(scored: DataFrame, out_dir: str) -> DataFrame:
    g = _group(scored)
    counts = M.confusion_counts(g, ["_g"]).cache()
    _save(M.accuracy_from_counts(counts).withColumn("label_auc", M.label_auc(counts)).drop("_g"), out_dir, "counts")
    _save(M.confusion_long(counts, ["_g"]).drop("_g", "_total"), out_dir, "confusion_matrix")
    return counts


def gini_tree(train: DataFrame):
    return DecisionTreeClassifier(labelCol="survived", impurity="gini", maxDepth=5, maxBins=32).fit(train)


def tree_gini_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Depth-5 Gini tree on class, sex, age and fare: held-out probabilities and
    classes; per-class, weighted and per-threshold metrics are written."""
    out_dir = out_dir or work_dir(spark, "tree_gini_job")
    _, train, test = _split(spark, source_dir)
    scored = _scored(gini_tree(train), test).cache()
    g = _group(scored)
    counts = M.confusion_counts(g, ["_g"]).cache()
    _save(M.class_metrics(counts, ["_g"]).drop("_g"), out_dir, "class_metrics")
    _save(M.weighted_metrics(counts).drop("_g"), out_dir, "weighted_metrics")
    tc = M.threshold_counts(g, ["_g"], score="probability")
    _save(M.threshold_metrics(tc).select("threshold", "precision"), out_dir, "precision_by_threshold")
    return scored


def tree_node_table(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nodes of the depth-5 Gini tree: split, depth and training row and class counts."""
    out_dir = out_dir or work_dir(spark, "tree_node_table")
    _, train, _ = _split(spark, source_dir)
    nodes = T.saved_nodes(spark, gini_tree(train), os.path.join(out_dir, "model"))
    return spark.createDataFrame(T.node_rows(nodes, CORE_FEATURES),
                                 "node_id int, parent_id int, depth int, feature string, threshold double, "
                                 "is_leaf boolean, n bigint, n_pos bigint")


ENTROPY_FEATURES = ["pclass", "sex_code", "age", "sibsp", "parch", "fare", "embarked_code"]


def tree_entropy_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Defaults filled, sex and port coded as categories, a depth-20 entropy tree
    with 34 bins whose leaves may hold a single row; held-out classes, with
    counts and accuracy written."""
    out_dir = out_dir or work_dir(spark, "tree_entropy_job")
    cur = curated(spark, source_dir, ["survived", "pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"]).dropna(
        subset=["survived", "pclass", "sex"])
    filled = cur.fillna({"age": DEFAULTS["age"], "embarked": DEFAULTS["embarked"], "fare": DEFAULTS["fare"],
                         "parch": DEFAULTS["parch"]})
    coded = filled.withColumns({
        "sex_code": F.when(F.col("sex") == "male", 0).otherwise(1),
        "embarked_code": F.when(F.col("embarked") == "S", 0).when(F.col("embarked") == "C", 1).otherwise(2),
        "split": split_by_share(KEY, 43, 28)})
    data = T.with_features(coded, ENTROPY_FEATURES, {"sex_code": 2, "embarked_code": 3}).cache()
    model = DecisionTreeClassifier(labelCol="survived", impurity="entropy", maxDepth=20, maxBins=34).fit(
        data.where(F.col("split") == "train"))
    scored = _scored(model, data.where(F.col("split") == "test")).drop("probability").cache()
    _report_counts(scored, out_dir)
    return scored


# Rows that a node needs to be split, rows that each leaf keeps, and complexity of the pruned tree.
PRUNE_MIN_SPLIT, PRUNE_MIN_LEAF, PRUNE_CP = 20, 7, 0.01
# Bins into which a feature is cut.
PRUNE_BINS = 64


def grow_for_pruning(train: DataFrame, max_depth: int = 30, max_bins: int = PRUNE_BINS):
    """A Gini tree grown until its leaves are small; 30 is the greatest depth that Spark allows."""
    return DecisionTreeClassifier(labelCol="survived", impurity="gini", maxDepth=max_depth, maxBins=max_bins,
                                  minInstancesPerNode=PRUNE_MIN_LEAF, leafCol="leaf").fit(train)


def grow_on_counts(counts: DataFrame, rows: float):
    """The tree that ``grow_for_pruning`` grows, from ``rows`` training rows counted by their bins in the column ``rows``."""
    # A leaf keeps its least rows by weight; half a row less leaves room for rounding.
    least = min((PRUNE_MIN_LEAF - 0.5) / max(rows, 1), 0.49)
    return DecisionTreeClassifier(labelCol="survived", impurity="gini", maxDepth=30, maxBins=PRUNE_BINS, weightCol="rows",
                                  minWeightFractionPerNode=least, leafCol="leaf").fit(counts)


def tree_pruned_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile the data, grow a Gini tree (20 rows to split, 7 per leaf), prune it
    at complexity 0.01 and classify test rows with the pruned tree.  Writes the
    profiles, the splits, the complexity table, predictions, confusion matrix
    and ROC points."""
    from tablelearn.operators import profile as R

    out_dir = out_dir or work_dir(spark, "tree_pruned_job")
    cur = curated(spark, source_dir)
    _save(R.numeric_summary(cur, ["pclass", "age", "sibsp", "parch", "fare"]), out_dir, "numeric_summary")
    _save(R.null_counts(cur), out_dir, "null_counts")
    _save(R.level_counts(cur, ["survived", "pclass", "sex", "embarked"]), out_dir, "level_counts")
    core, train, test = _split(spark, source_dir)
    for part in ("train", "test"):
        files.write_csv(core.where(F.col("split") == part).select(KEY, "survived", *CORE_FEATURES),
                        os.path.join(out_dir, f"{part}_split"))
    nodes = T.saved_nodes(spark, grow_for_pruning(train), os.path.join(out_dir, "model"))
    _save(spark.createDataFrame([(cp, splits, errors / (nodes[0].errors or 1.0))
                                 for cp, splits, errors in T.pruning_sequence(nodes, PRUNE_MIN_SPLIT).levels],
                                "cp double, nsplit int, rel_error double"), out_dir, "complexity_table")
    pruned = T.prune(nodes, PRUNE_CP, PRUNE_MIN_SPLIT)
    scored = test.select(KEY, F.col("survived").alias("label"),
                         T.leaf_expression(pruned, CORE_FEATURES, T.leaf_class).cast("int").alias("prediction"),
                         T.leaf_expression(pruned, CORE_FEATURES, T.leaf_probability).alias("probability")).cache()
    files.write_predictions(scored, os.path.join(out_dir, "predictions"), KEY, "prediction")
    _report_counts(scored, out_dir)
    _save(M.roc_points(M.threshold_counts(_group(scored), ["_g"], score="probability"), ["_g"]).drop("_g"),
          out_dir, "roc_points")
    return scored.select(KEY, "label", "prediction")


CV_FOLDS = 10


def cv_complexity_table(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complexity table of the pruned tree: for every pruning level its complexity,
    split count, relative training error, and ten-fold cross-validated relative
    error with its standard error.  All trees grow on the training rows counted by
    fold, class and bins, which tell them as much as the rows.  Held-out rows are
    counted per leaf and class of their fold's tree; these counts give the errors
    at all levels."""
    out_dir = out_dir or work_dir(spark, "cv_complexity_table")
    core = complete_core(spark, source_dir).where(F.col("split") == "train").cache()
    edges = candidate_thresholds(core, CORE_FEATURES, PRUNE_BINS)
    binned = core.select(assign_folds(KEY, CV_FOLDS).alias("fold"), "survived", *[bin_of(f, e).alias(f) for f, e in zip(CORE_FEATURES, edges)])
    train = T.with_features(binned.groupBy(*binned.columns).agg(F.count("*").cast("double").alias("rows")), CORE_FEATURES).cache()
    sizes = {row["fold"]: row["rows"] for row in train.groupBy("fold").agg(F.sum("rows").alias("rows")).collect()}
    core.unpersist()
    full = T.saved_nodes(spark, grow_on_counts(train, sum(sizes.values())), os.path.join(out_dir, "full"))
    levels = T.pruning_sequence(full, PRUNE_MIN_SPLIT).levels
    # Each level stands for the complexities up to the next one; their geometric mean is tested.
    cps = [cp for cp, _, _ in levels]
    tested = [math.sqrt(a * b) if a else b / 2 for a, b in zip(cps, cps[1:])] + [math.inf]
    wrong, n = [0] * len(levels), 0
    for f in range(CV_FOLDS):
        model = grow_on_counts(train.where(F.col("fold") != f), sum(sizes.values()) - sizes.get(f, 0))
        nodes = T.saved_nodes(spark, model, os.path.join(out_dir, f"fold{f}"))
        leaves, counts = T.leaf_ids(nodes), {}
        held_out = model.transform(train.where(F.col("fold") == f))
        for row in held_out.groupBy("leaf", "survived").agg(F.sum("rows").cast("long").alias("rows")).collect():
            counts.setdefault(leaves[int(row["leaf"])], [0, 0])[row["survived"]] += row["rows"]
            n += row["rows"]
        pruning = T.pruning_sequence(nodes, PRUNE_MIN_SPLIT)
        errors = T.held_out_errors(nodes, pruning, counts)
        wrong = [w + errors[pruning.level(cp)] for w, cp in zip(wrong, tested)]
    root = full[0].errors or 1.0
    rows = [(cp, splits, errors / root, w / root, math.sqrt(w * (1 - w / n)) / root)
            for (cp, splits, errors), w in zip(levels, wrong)]
    return spark.createDataFrame(rows, "cp double, nsplit int, rel_error double, xerror double, xstd double")


def _vote_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out rows scored by the 200-tree forest, which is fitted on the training rows."""
    core = complete_core(spark, source_dir).withColumn("pclass_code", F.col("pclass") - 1).cache()
    scored = forest_scores(core, "survived", ["age", "fare"], ["pclass_code", "male"], F.col("split") == "train",
                           trees=200, most_depth=30, bins=10, seed=43)
    return scored.where(F.col("split") == "test").select(KEY, F.col("survived").cast("int").alias("label"), "vote_share", "probability")


def forest_hard_votes(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Share of the 200-tree forest's trees that vote for survival, beside the mean
    of their leaf probabilities, for held-out rows; the confusion matrix and
    accuracy of the votes are written."""
    out_dir = out_dir or work_dir(spark, "forest_hard_votes")
    scored = _vote_forest(spark, source_dir).withColumn("prediction", (F.col("vote_share") > 0.5).cast("int")).cache()
    _report_counts(scored, out_dir)
    return scored


def forest_vote_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """200-tree forest (depth 30, 10 bins, seed 43) with class and sex as
    categories; held-out probabilities and classes, with the confusion matrix,
    accuracy, label AUC and probability AUC written."""
    out_dir = out_dir or work_dir(spark, "forest_vote_job")
    scored = _vote_forest(spark, source_dir).drop("vote_share").withColumn("prediction", (F.col("probability") > 0.5).cast("int")).cache()
    _report_counts(scored, out_dir)
    _save(M.roc_auc(M.threshold_counts(_group(scored), ["_g"], score="probability"), ["_g"]).drop("_g"),
          out_dir, "probability_auc")
    return scored


def small_forest(train: DataFrame, **extra):
    params = dict(labelCol="survived", numTrees=5, maxDepth=4, maxBins=32, seed=12345,
                  featureSubsetStrategy="auto", impurity="gini")
    params.update(extra)
    return RandomForestClassifier(**params).fit(train)


def forest_small_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five-tree forest (depth 4, seed 12345): held-out probabilities and classes;
    writes the numeric splits, split sizes, counts, ROC area and PR area."""
    out_dir = out_dir or work_dir(spark, "forest_small_job")
    core, train, test = _split(spark, source_dir)
    for part in ("train", "test"):
        files.write_csv(core.where(F.col("split") == part).select(KEY, "survived", *CORE_FEATURES),
                        os.path.join(out_dir, f"{part}_split"), quote_all=False)
    _save(core.groupBy("split").count(), out_dir, "split_sizes")
    scored = _scored(small_forest(train), test).cache()
    _report_counts(scored, out_dir)
    tc = M.threshold_counts(_group(scored), ["_g"], score="probability").cache()
    _save(M.roc_auc(tc, ["_g"]).join(M.pr_auc(tc, ["_g"]), "_g").drop("_g"), out_dir, "areas")
    return scored


# Trees, leaves of each, rows that a node needs to be split, and seed of the bounded forest.
BOUNDED = {"trees": 5, "most_leaves": 16, "least_rows": 16, "seed": 43}


def _mean(parts: list) -> Column:
    return sum(parts) / len(parts)


def forest_bounded_fit(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five bagged trees of at most 16 leaves, grown best first without a depth
    limit; held-out predictions.  The confusion matrix, accuracy, ROC points and
    each tree's depth and leaves are written."""
    out_dir = out_dir or work_dir(spark, "forest_bounded_fit")
    core = complete_core(spark, source_dir).cache()
    forest = fit_bounded_forest(core.where(F.col("split") == "train"), "survived", CORE_FEATURES, KEY, **BOUNDED)
    _save(spark.createDataFrame([(i, tree.depth(), len(tree.leaves())) for i, tree in enumerate(forest, 1)],
                                "tree int, depth int, leaves int"), out_dir, "trees")
    scored = core.where(F.col("split") == "test").select(
        KEY, F.col("survived").alias("label"), _mean([tree.expression() for tree in forest]).alias("probability"))
    scored = scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int")).cache()
    _report_counts(scored, out_dir)
    _save(M.roc_points(M.threshold_counts(_group(scored), ["_g"], score="probability"), ["_g"]).drop("_g"),
          out_dir, "roc_points")
    return scored


def forest_oob_importance(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy of each tree of the bounded forest on the training rows that it did
    not see, and what it loses when one feature's values are shuffled among them.

    Writes each feature's mean importance and impurity decrease, and the error
    and confusion matrix of votes by the trees that did not see a row.
    """
    out_dir = out_dir or work_dir(spark, "forest_oob_importance")
    train = complete_core(spark, source_dir).where(F.col("split") == "train").select(KEY, "survived", *CORE_FEATURES).cache()
    forest = fit_bounded_forest(train, "survived", CORE_FEATURES, KEY, **BOUNDED)
    misses = [left_out(KEY, BOUNDED["seed"], t) for t in range(len(forest))]
    unseen = train.withColumn("tree", F.explode(F.array(*[F.when(missed, t) for t, missed in enumerate(misses, 1)]))).where("tree is not null").cache()
    # The row at a place takes shuffled values from the row at the same place in random order.
    places = number_rows(unseen, [KEY], ["tree"], "place")
    drawn = unseen.select("tree", KEY, key_hash("oob", KEY).alias("draw"), *[F.col(f).alias(f"other_{f}") for f in CORE_FEATURES])
    donors = number_rows(drawn, ["draw", KEY], ["tree"], "place").drop("draw", KEY)

    def share(shuffled: str | None = None) -> Column:
        column = lambda f: F.col(f"other_{f}" if f == shuffled else f)
        return F.coalesce(*[F.when(F.col("tree") == t, tree.expression(column)) for t, tree in enumerate(forest, 1)])

    right = lambda value: F.avg(((value > 0.5).cast("int") == F.col("survived")).cast("double"))
    judged = places.join(donors, ["tree", "place"]).groupBy("tree").agg(
        F.count("*").alias("n_unseen"), right(share()).alias("accuracy"), *[right(share(f)).alias(f) for f in CORE_FEATURES])
    shuffled = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("shuffled_accuracy")) for f in CORE_FEATURES]))
    table = judged.select("tree", "n_unseen", "accuracy", shuffled).select(
        F.col("tree").cast("int").alias("tree"), "feature", "n_unseen", "accuracy", "shuffled_accuracy",
        (F.col("accuracy") - F.col("shuffled_accuracy")).alias("importance")).cache()
    gains = [(f, float(sum(tree.nodes[i].gain for tree in forest for i in tree.inner if tree.nodes[i].feature == k)))
             for k, f in enumerate(CORE_FEATURES)]
    _save(table.groupBy("feature").agg(F.avg("importance").alias("importance")).join(
        spark.createDataFrame(gains, "feature string, impurity_decrease double"), "feature"), out_dir, "features")
    # Each row is voted on by the trees that did not see it; a row that all saw has no vote.
    votes = sum(F.when(missed, tree.expression()).otherwise(0.0) for missed, tree in zip(misses, forest))
    voted = train.select(F.col("survived").alias("label"), votes.alias("votes"), sum(F.when(missed, 1).otherwise(0) for missed in misses).alias("voters"))
    _report_counts(voted.where("voters > 0").select("label", (F.col("votes") / F.col("voters") > 0.5).cast("int").alias("prediction")).cache(), out_dir)
    return table


def forest_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impurity importance of the five-tree forest and permutation importance
    (test accuracy lost when one feature is shuffled among test rows)."""
    core = complete_core(spark, source_dir).cache()
    train = T.with_features(core.where(F.col("split") == "train"), CORE_FEATURES)
    test = core.where(F.col("split") == "test")
    model = small_forest(train)

    def accuracy(df):
        out = model.transform(T.with_features(df, CORE_FEATURES))
        return out.agg(F.avg((F.col("prediction") == F.col("survived")).cast("double"))).first()[0]

    base = accuracy(test)
    # The row at a place takes a feature from the row at the same place in random order.
    places = number_rows(test, [KEY], out="place").cache()
    donors = number_rows(test, [key_hash("perm", KEY), KEY], out="place").cache()
    shuffled = lambda feature: places.drop(feature).join(donors.select("place", feature), "place")
    imp = model.featureImportances.toArray()
    rows = [(f, float(imp[i]), float(base - accuracy(shuffled(f)))) for i, f in enumerate(CORE_FEATURES)]
    return spark.createDataFrame(rows, "feature string, impurity double, permutation double")


def _read_exported(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported CSV folder as raw lines, drop every header line, parse."""
    header = "passenger_id,survived,pclass,male,age,fare"
    lines = files.drop_header_lines(spark.read.text(path), header)
    schema = "passenger_id bigint, survived int, pclass int, male int, age double, fare double"
    parsed = lines.select(F.from_csv("value", schema).alias("r")).select("r.*")
    return parsed


# Bins into which boosted trees cut a feature, Spark's default.
BOOST_BINS = 32


def boosted_trees(train: DataFrame, edges: list[list[float]]):
    """Boosted trees of 100 rounds with log loss, at most five levels deep, on the bins between ``edges``."""
    counts = T.count_alike(train, "survived", CORE_FEATURES, edges).cache()
    return GBTClassifier(labelCol="survived", weightCol="rows", maxIter=100, maxDepth=5, stepSize=0.1, lossType="logistic", seed=43).fit(counts)


def gbt_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gradient-boosted trees (100 rounds, depth 5, step 0.1, log loss) trained
    from exported CSV splits read back as lines with header lines dropped;
    held-out probabilities and classes, with counts, label AUC, the loss and
    the tree count written.  The trees grow on rows counted by their bins."""
    out_dir = out_dir or work_dir(spark, "gbt_job")
    core = complete_core(spark, source_dir)
    paths = {}
    for part in ("train", "test"):
        paths[part] = files.write_csv(core.where(F.col("split") == part).select(KEY, "survived", *CORE_FEATURES),
                                      os.path.join(out_dir, f"{part}_split"), quote_all=False)
    train = _read_exported(spark, paths["train"]).cache()
    edges = candidate_thresholds(train, CORE_FEATURES, BOOST_BINS)
    model = boosted_trees(train, edges)
    test = T.with_bins(_read_exported(spark, paths["test"]), CORE_FEATURES, edges)
    out = model.transform(test).select(KEY, F.col("survived").alias("label"),
                                       T.class_one_probability().alias("probability"))
    scored = out.withColumn("prediction", (F.col("probability") > 0.5).cast("int")).cache()
    _report_counts(scored, out_dir)
    _save(spark.createDataFrame([(model.getLossType(), model.getNumTrees)], "loss string, trees int"),
          out_dir, "model_summary")
    return scored


def gbt_stochastic_cutoff_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stochastic boosting (100 trees of depth 3 on random halves of the training
    rows, logistic loss) with the training cut-off in 0.30..0.70 that makes the
    fewest errors, applied to held-out rows; writes the splits, the confusion
    report and ROC points."""
    out_dir = out_dir or work_dir(spark, "gbt_stochastic_cutoff_job")
    core, train, test = _split(spark, source_dir)
    for part in ("train", "test"):
        files.write_csv(core.where(F.col("split") == part).select(KEY, "survived", *CORE_FEATURES),
                        os.path.join(out_dir, f"{part}_split"))
    model = GBTClassifier(labelCol="survived", maxIter=100, maxDepth=3, stepSize=0.1, subsamplingRate=0.5,
                          lossType="logistic", seed=43).fit(train)
    prob = T.class_one_probability()
    train_scores = model.transform(train).select(F.lit(0).alias("_g"), F.col("survived").alias("label"),
                                                 prob.alias("probability"))
    cutoff = choose_cutoff(cutoff_errors(train_scores, ["_g"], "label", "probability"), ["_g"]).first()["cutoff"]
    scored = model.transform(test).select(KEY, F.col("survived").alias("label"), prob.alias("probability")) \
        .withColumn("cutoff", F.lit(cutoff)) \
        .withColumn("prediction", (F.col("probability") >= F.col("cutoff")).cast("int")).cache()
    g = _group(scored)
    _save(M.confusion_report(M.confusion_counts(g, ["_g"])).drop("_g"), out_dir, "confusion_report")
    _save(M.roc_points(M.threshold_counts(g, ["_g"], score="probability"), ["_g"]).drop("_g"),
          out_dir, "roc_points")
    return scored
