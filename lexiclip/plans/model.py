"""Difficulty-model jobs: features, split, fit, predict, evaluate, trend, CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclip.operators import difficulty as D
from lexiclip.plans.analytics import DIFFICULTY_FEATURES_SQL, difficulty_features
from lexiclip.schemas import FEATURES as FEATURE_SCHEMA
from lexiclip.session import run_dir
from lexiclip.sources.tables import materialize


def _features(spark, root, out=None):
    features = difficulty_features(spark, root)
    if out is not None:
        features = materialize(spark, features, f"{out}/features")
    return features


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Each video's side of the seeded 80/20 split."""
    return D.train_test_split(_features(spark, root)).select("video_uid", "split")


_F = f"f AS ({DIFFICULTY_FEATURES_SQL})"
_SPLIT = ("CASE WHEN ('0x' || left(md5('42:' || video_uid), 8))::UBIGINT / 4294967296.0 < 0.2 "
          "THEN 'test' ELSE 'train' END")

TRAIN_TEST_SPLIT_SQL = f"WITH {_F} SELECT video_uid, {_SPLIT} AS split FROM f"

# Closed-form least squares of difficulty on (wpm, word_count) over ``r``.
_OLS = """
m AS (SELECT avg(wpm) AS a, avg(word_count) AS b, avg(difficulty_score) AS y,
             var_pop(wpm) AS saa, var_pop(word_count) AS sbb, covar_pop(wpm, word_count) AS sab,
             covar_pop(wpm, difficulty_score) AS say,
             covar_pop(word_count, difficulty_score) AS sby FROM r),
c AS (SELECT (sbb * say - sab * sby) / (saa * sbb - sab * sab) AS b1,
             (saa * sby - sab * say) / (saa * sbb - sab * sab) AS b2, a, b, y FROM m),
k AS (SELECT y - b1 * a - b2 * b AS b0, b1, b2 FROM c)
"""


def _fit_all(spark, root):
    features = _features(spark, root, run_dir(spark, "difficulty_fit"))  # the fit reads them several times
    model = D.fit(features)
    return features, model


def difficulty_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficients over all feature rows, and R squared."""
    features, model = _fit_all(spark, root)
    c = D.coefficients(model)
    r2 = D.r_squared(D.predict(model, D.complete_rows(features))) if model else None
    rows = [("intercept", c["intercept"]), ("wpm", c["wpm"]),
            ("word_count", c["word_count"]), ("r2", r2)]
    return spark.createDataFrame(rows, "term string, coefficient double")


DIFFICULTY_FIT_SQL = f"""
WITH {_F},
r AS (SELECT * FROM f WHERE wpm IS NOT NULL AND word_count IS NOT NULL
                        AND difficulty_score IS NOT NULL),
{_OLS},
e AS (SELECT 1 - sum(power(difficulty_score - (b0 + b1 * wpm + b2 * word_count), 2))
                 / (var_pop(difficulty_score) * count(*)) AS r2 FROM r, k GROUP BY ALL)
SELECT 'intercept' AS term, b0 AS coefficient FROM k
UNION ALL SELECT 'wpm', b1 FROM k
UNION ALL SELECT 'word_count', b2 FROM k
UNION ALL SELECT 'r2', r2 FROM e
"""


def _fit_split(spark, root, out):
    features = D.train_test_split(_features(spark, root, out))
    model = D.fit(features.where(F.col("split") == "train"))
    scored = D.scored_by_saved_model(model, features, f"{out}/model", spark)
    return features, model, scored


def difficulty_predict(spark: SparkSession, root: str) -> DataFrame:
    """Every feature row scored by the saved and reloaded train-split model."""
    _, _, scored = _fit_split(spark, root, run_dir(spark, "difficulty_predict"))
    return scored.select("video_uid", "split", "difficulty_score", "prediction")


_TRAIN = f"""
WITH {_F},
s AS (SELECT *, {_SPLIT} AS split FROM f),
r AS (SELECT * FROM s WHERE split = 'train' AND wpm IS NOT NULL AND word_count IS NOT NULL
                        AND difficulty_score IS NOT NULL),
{_OLS}
"""

DIFFICULTY_PREDICT_SQL = _TRAIN + """
SELECT video_uid, split, difficulty_score, b0 + b1 * wpm + b2 * word_count AS prediction
FROM s, k
"""


def difficulty_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """MSE and R squared on the test rows."""
    _, _, scored = _fit_split(spark, root, run_dir(spark, "difficulty_evaluate"))
    return D.evaluate(scored.where(F.col("split") == "test"))


_TEST_ERRORS = """,
t AS (SELECT difficulty_score AS y, b0 + b1 * wpm + b2 * word_count - difficulty_score AS err
      FROM s, k WHERE split = 'test')
"""

DIFFICULTY_EVALUATE_SQL = _TRAIN + _TEST_ERRORS + """
SELECT avg(err * err) AS mse, 1 - sum(err * err) / NULLIF(var_pop(y) * count(*), 0) AS r2,
       count(*)::BIGINT AS n
FROM t
"""


def difficulty_trend(spark: SparkSession, root: str) -> DataFrame:
    """Slope and intercept of difficulty on words per minute."""
    return D.trend(_features(spark, root))


DIFFICULTY_TREND_SQL = f"""
WITH {_F}
SELECT regr_slope(difficulty_score, wpm) AS slope,
       regr_intercept(difficulty_score, wpm) AS intercept, count(*)::BIGINT AS n
FROM f WHERE wpm IS NOT NULL AND difficulty_score IS NOT NULL
"""


def difficulty_model(spark: SparkSession, root: str) -> DataFrame:
    """The whole modelling job; writes the feature table and the model."""
    out = run_dir(spark, "difficulty_model")
    features, model, scored = _fit_split(spark, root, out)
    c = D.coefficients(model)
    ev = D.evaluate(scored.where(F.col("split") == "test")).first()
    n_train = D.complete_rows(features.where(F.col("split") == "train")).count()
    rows = [("intercept", c["intercept"]), ("coef_wpm", c["wpm"]),
            ("coef_word_count", c["word_count"]), ("mse", ev["mse"]), ("r2", ev["r2"]),
            ("n_train", float(n_train)), ("n_test", float(ev["n"]))]
    return spark.createDataFrame(rows, "statistic string, value double")


DIFFICULTY_MODEL_SQL = _TRAIN + _TEST_ERRORS + """,
ev AS (SELECT avg(err * err) AS mse, 1 - sum(err * err) / NULLIF(var_pop(y) * count(*), 0) AS r2,
              count(*) AS n FROM t)
SELECT 'intercept' AS statistic, b0 AS value FROM k
UNION ALL SELECT 'coef_wpm', b1 FROM k
UNION ALL SELECT 'coef_word_count', b2 FROM k
UNION ALL SELECT 'mse', mse FROM ev
UNION ALL SELECT 'r2', r2 FROM ev
UNION ALL SELECT 'n_train', (SELECT count(*) FROM r)::DOUBLE
UNION ALL SELECT 'n_test', n::DOUBLE FROM ev
"""


_KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_features_csv(features: DataFrame, path: str) -> None:
    """Headed CSV files, one column per feature."""
    features.select(*FEATURE_SCHEMA.fieldNames()).write.mode("overwrite") \
        .option("header", True).options(**_KEEP_SPACES).csv(path)


def read_features_csv(spark: SparkSession, path: str) -> DataFrame:
    """Feature rows from headed CSV files, with fixed types."""
    return spark.read.schema(FEATURE_SCHEMA).option("header", True) \
        .option("enforceSchema", False).options(**_KEEP_SPACES).csv(path)


def features_csv(spark: SparkSession, root: str) -> DataFrame:
    """The feature table written as headed CSV and read back."""
    path = f"{run_dir(spark, 'features_csv')}/features_csv"
    write_features_csv(_features(spark, root), path)
    return read_features_csv(spark, path)


FEATURES_CSV_SQL = DIFFICULTY_FEATURES_SQL
