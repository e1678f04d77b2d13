"""Jobs of the training side, over the modelling table (``churn_feature_rows``)."""

from __future__ import annotations

import dataclasses
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit import schemas
from lapsekit.config import CONTINUOUS_FEATURES, FEATURES, LABEL, MODEL_TABLE_COLUMNS, ModelSettings
from lapsekit.ml import metrics, neighbors, resampling, scaling
from lapsekit.ml.features import (
    ROW_ID, encode_cyclic, long_form, usable_training_rows, with_row_ids,
)
from lapsekit.ml.normality import shapiro_wilk
from lapsekit.ml.pipeline import AdaptiveNormalizer
from lapsekit.plans import training as plan
from lapsekit.session import ensure_checkpoint_dir, full_path, job_dir, path_exists
from lapsekit.sources.files import read_csv, read_parquet_columns, write_csv, write_parquet_gzip
from lapsekit.sources.tables import read_feature_rows, table_path

TABLE = "churn_feature_rows"


def _table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feature_rows(spark, table_path(tables_dir, TABLE))


def _usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_training_rows(encode_cyclic(_table(spark, tables_dir)))


def encode_cyclic_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The modelling table with mean hour and month replaced by cosine codes."""
    return encode_cyclic(_table(spark, tables_dir)).select(*MODEL_TABLE_COLUMNS)


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (role, label), rows without a month, distinct ids."""
    return _table(spark, tables_dir).groupBy("user_type", "churn_status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("month_access_date").isNull()).alias("rows_without_month"),
        F.count_distinct("user_primaryid").alias("distinct_ids"),
    )


def feature_csv_to_parquet(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Hands the modelling table over as CSV with a header, re-types it on
    read, stores it as gzip Parquet and reads back the 34 named columns."""
    base = work_dir or job_dir(spark, "feature_handoff", full_path(tables_dir))
    write_csv(_table(spark, tables_dir), os.path.join(base, "csv"))
    typed = read_csv(spark, os.path.join(base, "csv"), schemas.MODEL_TABLE)
    write_parquet_gzip(typed, os.path.join(base, "parquet"))
    return read_parquet_columns(spark, os.path.join(base, "parquet"), MODEL_TABLE_COLUMNS)


def fit_feature_quantiles(spark: SparkSession, tables_dir: str, n_quantiles: int = 100) -> DataFrame:
    """Exact quantiles of each continuous feature over the usable rows."""
    return scaling.fit_quantiles(_usable(spark, tables_dir), CONTINUOUS_FEATURES, n_quantiles)


def approx_feature_quantiles(
    spark: SparkSession, tables_dir: str, n_quantiles: int = 100, relative_error: float = 0.001
) -> DataFrame:
    """Sketched quantiles of each continuous feature with bounded rank error."""
    return scaling.fit_approx_quantiles(_usable(spark, tables_dir), CONTINUOUS_FEATURES, n_quantiles, relative_error)


def quantile_transform_values(spark: SparkSession, tables_dir: str, n_quantiles: int = 100) -> DataFrame:
    """Each distinct value of each continuous feature (rows with a month) with
    its mapping through the quantiles fitted on the usable rows."""
    fitted = scaling.fit_quantiles(_usable(spark, tables_dir), CONTINUOUS_FEATURES, n_quantiles)
    table = scaling.quantile_table(fitted)
    rows = [(f, *scaling.level_table(q)) for f, q in table.items()]
    arrays = F.broadcast(spark.createDataFrame(
        rows, "feature string, u array<double>, fa array<double>, la array<double>"
    ))
    encoded = encode_cyclic(_table(spark, tables_dir)).filter(F.col("month_access_date").isNotNull())
    values = long_form(encoded, CONTINUOUS_FEATURES).distinct()
    joined = values.join(arrays, "feature")
    return joined.select(
        "feature", "value",
        scaling.quantile_map_arrays(F.col("value"), F.col("u"), F.col("fa"), F.col("la")).alias("mapped"),
    )


def standard_scaler_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, population deviation and scale of each continuous feature."""
    return scaling.scaler_stats(_usable(spark, tables_dir), CONTINUOUS_FEATURES)


def shapiro_wilk_by_feature(
    spark: SparkSession, tables_dir: str, max_rows: int = 5000, alpha: float = 0.05, seed: int = 0
) -> DataFrame:
    """Shapiro-Wilk W, p-value and routing of each continuous feature."""
    rows = with_row_ids(_usable(spark, tables_dir).select(*FEATURES, LABEL), seed=seed)
    return shapiro_wilk(rows, CONTINUOUS_FEATURES, max_rows, alpha, seed)


def normalize_feature_matrix(spark: SparkSession, tables_dir: str, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """The model input matrix for every row with a month, fitted on the usable rows."""
    usable = with_row_ids(_usable(spark, tables_dir).select(*FEATURES, LABEL), seed=settings.seed)
    model = AdaptiveNormalizer(
        inputCols=CONTINUOUS_FEATURES, maxRows=settings.normality_rows, alpha=settings.alpha,
        nQuantiles=settings.n_quantiles, seed=settings.seed,
    ).fit(usable)
    rows = encode_cyclic(_table(spark, tables_dir)).filter(F.col("month_access_date").isNotNull())
    out = model.transform(rows)
    cols = [F.col(c) if c == "first_brand_ranking_indicator" else F.col(c).cast("double").alias(c) for c in FEATURES]
    return out.select("user_primaryid", "user_type", "churn_status", *cols)


def hard_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four reported metrics for the stand-in rule 'no plays in 7 days'."""
    rows = _table(spark, tables_dir).filter(F.col("user_type") == "train").select(
        F.col(LABEL), F.when(F.col("plays_L7D") == 0, 1).otherwise(0).alias("prediction")
    )
    return metrics.hard_class_metrics(rows, LABEL, "prediction")


def _stand_in_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir).filter(F.col("user_type") == "train").select(
        LABEL, (F.col("days_last_access") - F.col("plays_L7D")).alias("score")
    )


def roc_auc_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of the stand-in score 'days since last visit minus recent plays'."""
    return metrics.roc_auc(_stand_in_scores(spark, tables_dir), LABEL, "score")


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass histogram ROC AUC of the same stand-in score."""
    return metrics.approx_roc_auc(_stand_in_scores(spark, tables_dir), LABEL, "score").drop("error_bound")


def train_test_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed: int = 0) -> DataFrame:
    """Every usable row once, tagged 'test' (exactly ceil(0.2 n) rows) or 'train'."""
    rows = with_row_ids(_usable(spark, tables_dir).select(*MODEL_TABLE_COLUMNS), seed=seed)
    train, test = plan.split_rows(rows, test_size, seed)
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test"))).drop(ROW_ID)


def _with_distances(rows: DataFrame, found: DataFrame) -> DataFrame:
    tagged = rows.select("*", *neighbors.point_ids(FEATURES + [LABEL]))
    # Only the distances go on to the rows, not whose they are.
    distances = found.select(neighbors.PID, neighbors.PID2, F.transform("neighbours", lambda x: x["dist"]).alias("neighbour_distances"))
    return tagged.join(distances, [neighbors.PID, neighbors.PID2]).select(*FEATURES, LABEL, "neighbour_distances")


def knn_join(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Exact k nearest-neighbour distances of every usable row among the others."""
    rows = _usable(spark, tables_dir).select(*FEATURES, LABEL)
    ensure_checkpoint_dir(spark)
    pts = neighbors.weighted_points(rows, FEATURES, LABEL).checkpoint()
    return _with_distances(rows, neighbors.exact_knn(pts, FEATURES, k, LABEL))


def approx_knn_join(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Approximate k nearest-neighbour distances (k-means cells)."""
    rows = _usable(spark, tables_dir).select(*FEATURES, LABEL)
    pts = neighbors.weighted_points(rows, FEATURES, LABEL)
    return _with_distances(rows, neighbors.approx_knn(pts, pts, FEATURES, k, LABEL))


def _types() -> dict[str, T.DataType]:
    schema = encode_cyclic(_schema_frame()).schema
    return {f.name: f.dataType for f in schema.fields}


def _schema_frame() -> DataFrame:
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([], schemas.MODEL_TABLE)


def smote_oversample(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Usable rows plus synthetic minority rows up to the majority count."""
    rows = _usable(spark, tables_dir).select(*FEATURES, LABEL)
    return resampling.smote(rows, FEATURES, LABEL, k, seed, _types())


def edited_nearest_neighbours(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Usable rows whose k nearest other rows all share their label."""
    rows = _usable(spark, tables_dir).select(*FEATURES, LABEL)
    return resampling.edited_nearest_neighbours(rows, FEATURES, LABEL, k)


def smote_enn_resample(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """SMOTE (5 neighbours) then edited nearest neighbours (3) on the usable rows."""
    rows = _usable(spark, tables_dir).select(*FEATURES, LABEL)
    return resampling.smote_enn(rows, FEATURES, LABEL, 5, 3, seed)


def model_dir(spark: SparkSession, tables_dir: str, variant: str, settings: ModelSettings) -> str:
    """Where a model is kept: named by its tables and by all settings that shape it. The run date
    isn't one of them, so a model scores on later dates too."""
    shaping = {k: v for k, v in dataclasses.asdict(settings).items() if k != "run_date"}
    return job_dir(spark, f"model_{variant}", full_path(tables_dir), sorted(shaping.items()))


def _train(spark, tables_dir, variant: str, settings: ModelSettings, output_dir: str | None = None):
    table = _table(spark, tables_dir)
    fit = plan.train_and_evaluate if variant == "resampled" else plan.train_and_evaluate_holdout
    result = fit(table, settings)
    base = output_dir or model_dir(spark, tables_dir, variant, settings)
    result.model.write().overwrite().save(os.path.join(base, "model"))
    result.metrics.write.mode("overwrite").parquet(os.path.join(base, "metrics"))
    return result, base


def train_and_evaluate(spark: SparkSession, tables_dir: str, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Encode, rebalance, split, normalise, fit boosted trees; the hold-out
    metrics. Saves the fitted pipeline and the metrics row."""
    _, base = _train(spark, tables_dir, "resampled", settings)
    return spark.read.parquet(os.path.join(base, "metrics"))


def train_and_evaluate_holdout(spark: SparkSession, tables_dir: str, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """As train_and_evaluate, but split first and rebalance the 80% only."""
    _, base = _train(spark, tables_dir, "holdout", settings)
    return spark.read.parquet(os.path.join(base, "metrics"))


def _write_predictions(spark: SparkSession, scores: DataFrame, path: str) -> DataFrame:
    write_csv(scores, path)
    return read_csv(spark, path, plan_prediction_schema())


def plan_prediction_schema() -> T.StructType:
    return T.StructType([
        T.StructField("user_primaryid", T.StringType()), T.StructField("plays_L60D", T.LongType()),
        T.StructField("churn_prediction", T.IntegerType()), T.StructField("churn_probability", T.DoubleType()),
        T.StructField("date", T.StringType()),
    ])


def score_users(spark: SparkSession, tables_dir: str, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Trains as train_and_evaluate, then scores the 'predict' rows with that
    fit and writes the predictions as CSV with a header."""
    result, base = _train(spark, tables_dir, "resampled", settings)
    scores = plan.score_users(result.model, _table(spark, tables_dir), settings)
    return _write_predictions(spark, scores, os.path.join(base, f"predictions/date={settings.run_date}"))


def saved_model(spark: SparkSession, tables_dir: str, settings: ModelSettings = ModelSettings()) -> PipelineModel:
    """The pipeline saved by an earlier training run on these tables and
    settings; trained and saved now only if none was saved."""
    path = os.path.join(model_dir(spark, tables_dir, "resampled", settings), "model")
    if not path_exists(spark, path):
        _train(spark, tables_dir, "resampled", settings)
    return PipelineModel.load(path)


def score_with_saved_model(spark: SparkSession, tables_dir: str, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Scores the 'predict' rows with the pipeline saved by an earlier
    training run (trained now only if none was saved)."""
    base = model_dir(spark, tables_dir, "resampled", settings)
    model = saved_model(spark, tables_dir, settings)
    scores = plan.score_users(model, _table(spark, tables_dir), settings)
    return _write_predictions(spark, scores, os.path.join(base, f"saved_model_predictions/date={settings.run_date}"))


def explain_user_scores(spark: SparkSession, tables_dir: str, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Why each 'predict' row has its lapse score: the contribution of every
    feature, by the saved model (trained now only if none was saved)."""
    return plan.explain_users(saved_model(spark, tables_dir, settings), _table(spark, tables_dir))
