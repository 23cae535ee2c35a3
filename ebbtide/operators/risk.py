"""Abandonment-risk labels, splits, training, evaluation and scoring.

Labels look forward over dense (calendar) weeks; features look back; the
train/test split and the cross-validation folds are by repository, so no
repository's weeks are on both sides.  The classifier is MLlib's
gradient-boosted trees, trained on the 11 numeric weekly features with
classes weighted inversely to their frequency so that the rare "abandoned"
class is not ignored (favouring recall).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.schemas import FEATURE_COLUMNS

# The share of repositories held out; the rest form N_FOLDS folds.
HELD_OUT = 0.2
N_FOLDS = 5


def label_abandonment(dense: DataFrame, horizon: int = 4) -> DataFrame:
    """Add `label`: 1 when the next `horizon` dense weeks have no activity.

    Rows without `horizon` following weeks are dropped; the current week's
    own activity does not count.
    """
    ahead = Window.partitionBy("repo_name").orderBy("week_start").rowsBetween(1, horizon)
    return (
        dense.withColumn("future_score", F.sum("activity_score").over(ahead))
        .withColumn("future_rows", F.count(F.lit(1)).over(ahead))
        .filter(F.col("future_rows") == horizon)
        .withColumn("label", (F.col("future_score") == 0).cast("int"))
        .drop("future_score", "future_rows")
    )


def assign_folds(repos: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Per repository: `is_test` and `fold` (0..4, NULL when held out).

    Repositories take their turn by a hash of their name, and each joins the
    group that is furthest behind its share of all repositories so far.  The
    result depends only on the set of names, not on row order or partitioning.
    Names in `known`, an earlier assignment, keep their place and count
    towards its share; so repositories that join one by one are spread like
    those that come together, and none moves from training to test.

    The ordering runs over one row per repository, so it is bounded by the
    watchlist, not by events.
    """
    names = repos.select("repo_name").distinct()
    if known is None:
        return dealt_out(names, {})
    known = known.select("repo_name", "is_test", "fold")
    sizes = {row["fold"]: row["count"] for row in known.groupBy("fold").count().collect()}
    return known.unionByName(dealt_out(names.join(known, "repo_name", "left_anti"), sizes))


def dealt_out(names: DataFrame, sizes: dict[int | None, int]) -> DataFrame:
    """Deal names to the held-out set (None) and the folds, which have `sizes` already."""
    shares = {None: HELD_OUT, **{fold: (1 - HELD_OUT) / N_FOLDS for fold in range(N_FOLDS)}}
    groups = names.sparkSession.createDataFrame(
        [(fold, sizes.get(fold, 0), share) for fold, share in shares.items()],
        "fold int, size long, share double",
    )
    # The n-th place of a group is due when its share of all repositories reaches n.
    due = (F.col("size") + F.col("place") - 0.5) / F.col("share")
    places = groups.crossJoin(names.agg(F.count("*").alias("count"))).where("count > 0").select(
        "*", F.explode(F.sequence(F.lit(1), "count")).alias("place")
    ).select("fold", F.row_number().over(Window.orderBy(due, F.asc_nulls_first("fold"))).alias("turn"))
    order = Window.orderBy(F.xxhash64(F.lit("ebbtide-split"), F.col("repo_name")), "repo_name")
    return names.withColumn("turn", F.row_number().over(order)).join(places, "turn").select(
        "repo_name", F.col("fold").isNull().alias("is_test"), "fold"
    )


def training_rows(labelled: DataFrame, known_folds: DataFrame | None = None) -> DataFrame:
    """Labelled rows with NULL baselines as 0 and the repository's split."""
    folds = assign_folds(labelled.select("repo_name").distinct(), known_folds)
    filled = labelled.fillna(0.0, subset=["push_count_4wk_avg", "star_count_4wk_avg"])
    return filled.join(folds, "repo_name").select(
        "repo_name", "week_start", *FEATURE_COLUMNS, "label", "is_test", "fold"
    )


def with_class_weights(rows: DataFrame) -> DataFrame:
    """Add `weight` = n / (2 x class count), so both classes weigh the same."""
    counts = rows.agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")
    ).first()
    n, pos = int(counts["n"]), int(counts["pos"] or 0)
    neg = n - pos
    w_pos = n / (2.0 * pos) if pos else 1.0
    w_neg = n / (2.0 * neg) if neg else 1.0
    return rows.withColumn(
        "weight", F.when(F.col("label") == 1, F.lit(w_pos)).otherwise(F.lit(w_neg))
    )


def risk_pipeline(
    seed: int = 7, max_iter: int = 20, max_depth: int = 4, step_size: float = 0.1
) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        maxIter=max_iter,
        maxDepth=max_depth,
        stepSize=step_size,
        seed=seed,
    )
    return Pipeline(stages=[assembler, gbt])


def train_risk_model(rows: DataFrame, seed: int = 7, **params) -> PipelineModel:
    """Fit the weighted boosted-tree model on labelled feature rows."""
    weighted = with_class_weights(rows.withColumn("label", F.col("label").cast("double")))
    return risk_pipeline(seed, **params).fit(weighted)


def score(model: PipelineModel, rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add `risk` (probability of abandonment) and `prediction` at `threshold`."""
    filled = rows.fillna(0.0, subset=["push_count_4wk_avg", "star_count_4wk_avg"])
    scored = model.transform(filled)
    risk = vector_to_array("probability")[1]
    return scored.select(*rows.columns, risk.alias("risk")).withColumn(
        "prediction", (F.col("risk") >= threshold).cast("int")
    )


def classification_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Positive-class confusion counts, accuracy, precision, recall and F1.

    Each ratio is NULL when its denominator is 0.
    """
    y, p = F.col(label) == 1, F.col(prediction) == 1
    counts = scored.agg(
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
        F.count_if(~y & ~p).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    return counts.select(
        "tp",
        "fp",
        "fn",
        "tn",
        F.try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.try_divide(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
    )


def cross_validate(rows: DataFrame, seed: int = 7, parallelism: int = N_FOLDS, **params) -> DataFrame:
    """Per fold: train on the other folds, score this fold, report its metrics.

    Each fold's model trains on distributed rows; up to `parallelism` folds
    are fitted at once from driver threads, so their Spark jobs share the
    cluster.  Fitting is eager, so the returned frame only re-scores the
    held-back fold when evaluated.
    """
    train = rows.filter(~F.col("is_test"))

    def fold_metrics(fold: int) -> DataFrame:
        model = train_risk_model(train.filter(F.col("fold") != fold), seed, **params)
        held = score(model, train.filter(F.col("fold") == fold))
        return classification_metrics(held).select(
            F.lit(fold).cast("int").alias("fold"),
            (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n_rows"),
            "accuracy",
            "precision",
            "recall",
            "f1",
        )

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        per_fold = list(pool.map(fold_metrics, range(N_FOLDS)))
    return reduce(DataFrame.unionByName, per_fold)


def rank_by_risk(scored: DataFrame) -> DataFrame:
    """Flag and rank repositories by risk, highest first, ties by name.

    One row per repository, so the global ranking window is bounded by the
    number of watched repositories, not by event volume.
    """
    order = Window.orderBy(F.col("risk").desc(), F.col("repo_name").asc())
    return scored.select(
        "repo_name",
        "week_start",
        "risk",
        (F.col("risk") >= 0.5).alias("at_risk"),
        F.row_number().over(order).cast("int").alias("risk_rank"),
    )
