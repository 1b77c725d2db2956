"""The clip difficulty model: split, fit, predict, evaluate, trend.

The split is a hash of (seed, uid), so a row's side never depends on
partitioning or on other rows.  The fit is MLlib's exact normal-equation
least squares; one aggregate of cross products checks the design first, so a
rank-deficient design reports NULL instead of an arbitrary solution.
Everything that touches rows runs as Spark jobs; only 3x3 summaries reach the
driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("wpm", "word_count")
LABEL = "difficulty_score"
SEED = 42
TEST_SHARE = 0.2
HASH_SPACE = float(2 ** 32)
SINGULAR = 1e-9


def split_side(uid, seed: int = SEED, test_share: float = TEST_SHARE):
    """'test' or 'train' from the first 32 bits of md5('{seed}:{uid}')."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), uid)), 1, 8), 16, 10) \
        .cast("double") / F.lit(HASH_SPACE)
    return F.when(h < F.lit(test_share), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(features: DataFrame, seed: int = SEED,
                     test_share: float = TEST_SHARE) -> DataFrame:
    return features.withColumn("split", split_side(F.col("video_uid"), seed, test_share))


def complete_rows(df: DataFrame) -> DataFrame:
    return df.dropna(subset=[*FEATURES, LABEL])


def is_full_rank(rows: DataFrame) -> bool:
    """Whether [1, wpm, word_count] has full column rank over ``rows``
    (determinant of the centred cross-product matrix, scaled)."""
    a, b = (F.col(c) for c in FEATURES)
    r = rows.agg(F.count(F.lit(1)).alias("n"), F.var_pop(a).alias("va"),
                 F.var_pop(b).alias("vb"), F.covar_pop(a, b).alias("cab")).first()
    if r["n"] is None or r["n"] < 3 or not r["va"] or not r["vb"]:
        return False
    det = r["va"] * r["vb"] - r["cab"] ** 2
    return det > SINGULAR * r["va"] * r["vb"]


def fit(train: DataFrame) -> PipelineModel | None:
    """Ordinary least squares with intercept of difficulty on wpm and word count;
    None when the design is rank deficient."""
    rows = complete_rows(train)
    if not is_full_rank(rows):
        return None
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_x"),
        LinearRegression(featuresCol="_x", labelCol=LABEL, predictionCol="prediction",
                         solver="normal", regParam=0.0, elasticNetParam=0.0,
                         standardization=False, fitIntercept=True)])
    return pipeline.fit(rows)


def coefficients(model: PipelineModel | None) -> dict[str, float | None]:
    if model is None:
        return {"intercept": None, "wpm": None, "word_count": None}
    lr = model.stages[-1]
    return {"intercept": float(lr.intercept), "wpm": float(lr.coefficients[0]),
            "word_count": float(lr.coefficients[1])}


def predict(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Add ``prediction`` (NULL without a model or with NULL features)."""
    if model is None:
        return features.withColumn("prediction", F.lit(None).cast("double"))
    c = coefficients(model)
    return features.withColumn(
        "prediction", F.lit(c["intercept"]) + F.lit(c["wpm"]) * F.col("wpm")
        + F.lit(c["word_count"]) * F.col("word_count"))


def scored_by_saved_model(model: PipelineModel | None, features: DataFrame, path: str,
                          spark) -> DataFrame:
    """Save the model, load it back and score ``features`` with the loaded copy."""
    if model is None:
        return predict(None, features)
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    complete = complete_rows(features)
    scored = loaded.transform(complete).drop("_x")
    missing = features.join(complete.select("video_uid"), "video_uid", "left_anti") \
        .withColumn("prediction", F.lit(None).cast("double"))
    return scored.unionByName(missing)


def evaluate(predictions: DataFrame) -> DataFrame:
    """MSE and R squared (1 - SSE/SST around these rows' mean), and the row count."""
    rows = predictions.where(F.col("prediction").isNotNull() & F.col(LABEL).isNotNull())
    err = F.col("prediction") - F.col(LABEL)
    return rows.agg(
        F.avg(err * err).alias("mse"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err),
                                   F.var_pop(LABEL) * F.count(F.lit(1)))).alias("r2"),
        F.count(F.lit(1)).alias("n"))


def r_squared(predictions: DataFrame) -> float | None:
    return evaluate(predictions).first()["r2"]


def trend(features: DataFrame) -> DataFrame:
    """Least-squares line of difficulty on wpm alone over all complete rows."""
    rows = features.where(F.col("wpm").isNotNull() & F.col(LABEL).isNotNull())
    return rows.agg(F.regr_slope(LABEL, "wpm").alias("slope"),
                    F.regr_intercept(LABEL, "wpm").alias("intercept"),
                    F.count(F.lit(1)).alias("n"))
