"""Named queries of the abandonment-risk model.

Training rows are written through `checkpoint()` (to the shared checkpoint
folder) before any model is fitted, so boosting iterations and folds reuse
them instead of recomputing dense weeks from the archive, and a lost
executor does not send the job back to the raw events.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.functions.schemas import COUNT_COLUMNS, COUNTED_TYPES, EVENT_TYPES, FEATURE_COLUMNS
from ebbtide.operators import features as feat
from ebbtide.operators import risk as rk
from ebbtide.plans import inputs as inp
from ebbtide.plans.inputs import AS_OF
from ebbtide.plans.sql_fragments import (
    DENSE_CTES,
    GOLD_CTES,
    LABELLED_CTE,
    with_ctes,
)
from ebbtide.session import checkpoint_root, work_dir

_LABELLED_CTES = GOLD_CTES[:4] + DENSE_CTES + [LABELLED_CTE]


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.label_abandonment(inp.dense(spark, data_dir))


FOLDS = "repo_name string, is_test boolean, fold int"

# Training rows per partition: boosting runs several jobs per tree level,
# so partitions are sized to the data rather than to the shuffle setting.
ROWS_PER_PARTITION = 200_000


def _training(
    spark: SparkSession,
    data_dir: str,
    rows_per_partition: int = ROWS_PER_PARTITION,
    known_folds: DataFrame | None = None,
) -> DataFrame:
    checkpoint_root(spark)
    rows = rk.training_rows(_labelled(spark, data_dir), known_folds).checkpoint(eager=True)
    n = rows.count()
    return rows.coalesce(max(1, -(-n // rows_per_partition)))


def _model(spark: SparkSession, data_dir: str, model_dir: str | None) -> PipelineModel:
    """The model saved in `model_dir`, or one trained now."""
    if model_dir:
        return PipelineModel.load(f"{model_dir}/model")
    return rk.train_risk_model(_training(spark, data_dir).filter(~F.col("is_test")))


ABANDONMENT_LABELS_SQL = with_ctes(
    _LABELLED_CTES,
    "SELECT repo_name, week_start, CAST(future_score = 0 AS INTEGER) AS label FROM labelled",
)


def abandonment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dense weekly row labelled 1 when the next four weeks are silent."""
    return _labelled(spark, data_dir).select("repo_name", "week_start", "label")


def fold_assignment(spark: SparkSession, data_dir: str, folds_dir: str | None = None) -> DataFrame:
    """Each repository's held-out flag or cross-validation fold, kept in `folds_dir`.

    Repositories that the folder knows from earlier runs stay where they are,
    and only new ones are added to it.
    """
    folds_dir = folds_dir or work_dir(spark, "folds")
    repos = inp.dense(spark, data_dir).select("repo_name").distinct()
    # An empty addition creates the folder on the first run.
    spark.createDataFrame([], FOLDS).write.mode("append").parquet(folds_dir)
    known = spark.read.schema(FOLDS).parquet(folds_dir)
    added = rk.assign_folds(repos, known).join(known, "repo_name", "left_anti")
    added.coalesce(1).write.mode("append").parquet(folds_dir)
    stored = spark.read.schema(FOLDS).parquet(folds_dir)
    return stored.join(repos, "repo_name", "left_semi")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready labelled rows with the repository's split."""
    return rk.training_rows(_labelled(spark, data_dir))


CLASSIFICATION_METRICS_SQL = with_ctes(
    _LABELLED_CTES
    + [
        """c AS (SELECT
  count(*) FILTER (WHERE future_score = 0 AND activity_score = 0) AS tp,
  count(*) FILTER (WHERE future_score <> 0 AND activity_score = 0) AS fp,
  count(*) FILTER (WHERE future_score = 0 AND activity_score <> 0) AS fn,
  count(*) FILTER (WHERE future_score <> 0 AND activity_score <> 0) AS tn
FROM labelled)""",
        """r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c)""",
    ],
    """SELECT CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
  CAST(tn AS BIGINT) AS tn,
  CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
  precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM r""",
)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the stand-in rule "a silent week predicts abandonment"."""
    labelled = _labelled(spark, data_dir)
    predicted = labelled.withColumn("prediction", (F.col("activity_score") == 0).cast("int"))
    return rk.classification_metrics(predicted)


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validation of the risk classifier on training repositories."""
    return rk.cross_validate(_training(spark, data_dir))


def risk_model_training(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, earlier_dir: str | None = None
) -> DataFrame:
    """Train on training repositories, save the model, score held-out rows.

    The model and the repositories' folds are saved in `model_dir`, which must
    not hold a model yet.  With the folder of an earlier model, repositories
    that it knew keep their folds.
    """
    known = spark.read.parquet(f"{earlier_dir}/folds") if earlier_dir else None
    rows = _training(spark, data_dir, known_folds=known)
    model = rk.train_risk_model(rows.filter(~F.col("is_test")))
    model_dir = model_dir or work_dir(spark, "risk-model")
    model.save(f"{model_dir}/model")
    rows.select("repo_name", "is_test", "fold").distinct().write.parquet(f"{model_dir}/folds")
    held = rk.score(model, rows.filter(F.col("is_test")))
    return held.select("repo_name", "week_start", F.col("label").cast("int"), "risk")


def risk_scores(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every repository's last complete week and rank those at risk."""
    model = _model(spark, data_dir, model_dir)
    latest = inp.dense(spark, data_dir).filter(
        F.col("week_start") == feat.last_complete_week(AS_OF)
    )
    return rk.rank_by_risk(rk.score(model, latest))


def risk_reasons(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """How much each feature of a repository's last complete week raises its risk.

    `effect` is the risk minus what it would be with that feature at the
    median of all repositories and the others unchanged.
    """
    model = _model(spark, data_dir, model_dir)
    latest = (
        inp.dense(spark, data_dir).filter(F.col("week_start") == feat.last_complete_week(AS_OF))
        .fillna(0.0, subset=["push_count_4wk_avg", "star_count_4wk_avg"])
        .select("repo_name", *(F.col(c).cast("double") for c in FEATURE_COLUMNS))
        .checkpoint()
    )
    typical = latest.agg(*(F.median(c).alias(c) for c in FEATURE_COLUMNS)).first()
    # Each repository is scored as it is (no feature) and once with each feature made typical.
    features = F.array(F.lit(None).cast("string"), *map(F.lit, FEATURE_COLUMNS))
    value = F.coalesce(*(F.when(F.col("feature") == c, F.col(c)) for c in FEATURE_COLUMNS))
    middle = F.coalesce(
        *(F.when(F.col("feature") == c, F.lit(typical[c]).cast("double")) for c in FEATURE_COLUMNS)
    )
    changed = (
        latest.withColumn("feature", F.explode(features))
        .withColumns({"value": value, "typical": middle})
        .withColumns({
            c: F.when(F.col("feature") == c, F.col("typical")).otherwise(F.col(c))
            for c in FEATURE_COLUMNS
        })
    )
    of_repo = Window.partitionBy("repo_name")
    risk = F.max(F.when(F.col("feature").isNull(), F.col("changed_risk"))).over(of_repo)
    by_effect = of_repo.orderBy(F.desc("effect"), "feature")
    return (
        rk.score(model, changed).withColumnRenamed("risk", "changed_risk")
        .withColumn("risk", risk).where("feature is not null")
        .withColumn("effect", F.col("risk") - F.col("changed_risk"))
        .select("repo_name", "feature", "value", "typical", "risk", "effect",
                F.row_number().over(by_effect).alias("reason_rank"))
    )


BACKTEST_CUTOFFS = ("2024-04-08T00:00:00Z", "2024-05-06T00:00:00Z", "2024-06-03T00:00:00Z")


def risk_backtest(
    spark: SparkSession, data_dir: str, cutoffs: tuple[str, ...] = BACKTEST_CUTOFFS
) -> DataFrame:
    """Scores that the classifier would have given at past dates, with what came after.

    For each date it learns only from weeks whose following four weeks were over
    by then, and scores the last complete week of every repository.
    """
    checkpoint_root(spark)
    labelled = _labelled(spark, data_dir).checkpoint()

    def scores_at(cutoff: str) -> DataFrame:
        end = feat.instant(cutoff)
        known = labelled.where(F.col("week_start") + F.expr("INTERVAL 35 DAYS") <= end)
        model = rk.train_risk_model(
            known.fillna(0.0, subset=["push_count_4wk_avg", "star_count_4wk_avg"])
        )
        latest = labelled.where(F.col("week_start") == end - F.expr("INTERVAL 7 DAYS"))
        return rk.score(model, latest).select(
            end.alias("cutoff"), "repo_name", F.col("label").cast("int").alias("label"), "risk"
        )

    return reduce(DataFrame.unionByName, map(scores_at, cutoffs))


def live_feature_rows(
    live: DataFrame, dense: DataFrame, as_of: str = AS_OF, hours: int = 72
) -> DataFrame:
    """One weekly-equivalent feature row per repository from live rates.

    Each type's count over the last `hours` is scaled to a week
    (x 168 / hours); the baselines are the calendar means of the last four
    dense weeks; score and momentum follow from those rates.
    """
    end = feat.instant(as_of)
    scale = 168.0 / hours
    recent = live.filter(
        F.col("event_type").isin(EVENT_TYPES)
        & (F.col("created_at") > end - F.expr(f"INTERVAL {int(hours)} HOURS"))
        & (F.col("created_at") <= end)
    )
    rates = recent.groupBy("repo_name").agg(
        *[
            (F.count_if(F.col("event_type") == t) * F.lit(scale)).alias(c)
            for t, c in COUNTED_TYPES.items()
        ]
    )
    last_week = feat.last_complete_week(as_of)
    baselines = (
        dense.filter(F.col("week_start") >= last_week - F.expr("INTERVAL 21 DAYS"))
        .groupBy("repo_name")
        .agg(
            F.avg("push_count").alias("push_count_4wk_avg"),
            F.avg("star_count").alias("star_count_4wk_avg"),
        )
    )
    joined = baselines.join(rates, "repo_name", "left").fillna(0.0, subset=COUNT_COLUMNS)
    return joined.select(
        "repo_name",
        feat.instant(as_of).alias("week_start"),
        *COUNT_COLUMNS,
        "push_count_4wk_avg",
        "star_count_4wk_avg",
        (F.col("push_count") + 2 * F.col("pr_count") + F.col("issue_count")).alias("activity_score"),
        (F.col("push_count") - F.col("push_count_4wk_avg")).alias("momentum_delta"),
    )


def live_risk_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score repositories from live 72-hour rates instead of completed weeks."""
    model = _model(spark, data_dir, model_dir)
    live_rows = live_feature_rows(
        inp.table(spark, data_dir, "stored_events"), inp.dense(spark, data_dir)
    )
    return rk.rank_by_risk(rk.score(model, live_rows))


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated grid search over tree depth and boosting rounds.

    The score is the F2 measure of the abandoned class, which weighs recall
    twice as much as precision; folds are the repository folds.
    """
    rows = rk.with_class_weights(
        _training(spark, data_dir)
        .filter(~F.col("is_test"))
        .withColumn("label", F.col("label").cast("double"))
    )
    pipeline = rk.risk_pipeline()
    gbt = pipeline.getStages()[-1]
    grid = (
        ParamGridBuilder().addGrid(gbt.maxDepth, [3, 5]).addGrid(gbt.maxIter, [10, 20]).build()
    )
    evaluator = MulticlassClassificationEvaluator(
        labelCol="label", metricName="fMeasureByLabel", metricLabel=1.0, beta=2.0
    )
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        foldCol="fold",
        numFolds=rk.N_FOLDS,
        parallelism=4,
        seed=7,
    )
    fitted = cv.fit(rows)
    best = max(range(len(grid)), key=lambda i: fitted.avgMetrics[i])
    results = [
        (int(p[gbt.maxDepth]), int(p[gbt.maxIter]), float(m), i == best)
        for i, (p, m) in enumerate(zip(grid, fitted.avgMetrics))
    ]
    return spark.createDataFrame(
        results, "max_depth int, max_iter int, mean_f2 double, is_best boolean"
    )

