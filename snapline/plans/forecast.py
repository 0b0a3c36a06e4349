"""A model that scores entities for an upcoming price drop.

The daily fact is a feature table: for each entity and day, lagged returns,
flow z-scores and absorption are known. The label is whether the price falls
by at least the drop threshold over the next seven observed rows. A logistic
regression (Spark ML, trained where the data lives) is fitted on earlier days,
checked on the most recent labelled days it never saw, and scores each
entity's latest row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapline.operators.latest import greatest_per_key

HORIZON_ROWS = 7
DROP_THRESHOLD = -0.15
HOLDOUT_DAYS = 30

BASE_FEATURES = ("price_7d_pct", "price_30d_pct", "flow_zscore", "absorption_ratio")


@dataclass
class ForecastResult:
    scores: DataFrame  # netuid, as_of_date, drop_probability, holdout_auc, n_train
    holdout_auc: float | None
    n_train: int


def features(fact: DataFrame, clip: float = 50.0) -> DataFrame:
    """Lagged features and the forward label per fact row (label NULL when unknown).

    ``label_date`` is the day whose price decides the label. Features are clipped to ``clip`` on both sides.
    """
    w = Window.partitionBy("netuid").orderBy("as_of_date")
    price = F.col("alpha_price_tao")
    cols = {
        "ret_1": F.try_divide(price, F.lag(price, 1).over(w)) - F.lit(1.0),
        "absorb_7_mean": F.avg("absorption_ratio").over(w.rowsBetween(-6, 0)),
        "z_prev": F.lag("flow_zscore", 1).over(w),
    }
    future = F.try_divide(F.lead(price, HORIZON_ROWS).over(w), price) - F.lit(1.0)
    rows = fact.select(
        "netuid", "as_of_date", *BASE_FEATURES,
        *[expr.alias(name) for name, expr in cols.items()],
        F.when(future.isNotNull(), (future <= F.lit(DROP_THRESHOLD)).cast("double")).alias("label"),
        F.lead("as_of_date", HORIZON_ROWS).over(w).alias("label_date"),
    )
    names = [*BASE_FEATURES, *cols]
    filled = [F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in names]
    missing = [F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in names]
    clipped = rows.select("netuid", "as_of_date", "label", "label_date", *filled, *missing)
    # Heavy tails (ratios of small prices) are clipped so one outlier cannot dominate.
    return clipped.select(
        "netuid", "as_of_date", "label", "label_date",
        *[F.greatest(F.least(F.col(c), F.lit(clip)), F.lit(-clip)).alias(c) for c in names],
        *[f"{c}_missing" for c in names],
    )


def feature_names(table: DataFrame) -> list[str]:
    return [c for c in table.columns if c not in ("netuid", "as_of_date", "label", "label_date")]


def fit_and_score(fact: DataFrame, model_dir: str, holdout_days: int = HOLDOUT_DAYS) -> ForecastResult:
    """Fit on earlier days, evaluate on the held-out recent days, score latest rows.

    The fitted pipeline is saved under ``model_dir`` and scoring uses the saved
    model, so every score can be traced to a stored model.
    """
    table = features(fact)
    last_day = table.agg(F.max("as_of_date")).first()[0]
    if last_day is None:
        empty = fact.sparkSession.createDataFrame(
            [], "netuid int, as_of_date date, drop_probability double, holdout_auc double, n_train bigint"
        )
        return ForecastResult(empty, None, 0)
    split = last_day - dt.timedelta(days=holdout_days + HORIZON_ROWS)
    labelled = table.where(F.col("label").isNotNull())
    # Labels of training rows must not use prices of the held-out days.
    train = labelled.where(F.col("label_date") < F.lit(split))
    test = labelled.where(F.col("as_of_date") >= F.lit(split))
    names = feature_names(table)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ])
    n_train = train.count()
    if n_train == 0 or train.select("label").distinct().count() < 2:
        model = None
    else:
        pipeline.fit(train).write().overwrite().save(model_dir)
        model = PipelineModel.load(model_dir)
    auc = None
    if model is not None and test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    newest = greatest_per_key(
        table, keys=["netuid"], order=["as_of_date"], columns=[c for c in table.columns if c != "netuid"]
    )
    if model is None:
        probability = F.lit(None).cast("double")
        scored = newest
    else:
        scored = model.transform(newest)
        probability = vector_to_array("probability")[1]
    scores = scored.select(
        "netuid", "as_of_date", probability.alias("drop_probability"),
        F.lit(auc).cast("double").alias("holdout_auc"), F.lit(n_train).cast("long").alias("n_train"),
    )
    return ForecastResult(scores, auc, n_train)
