"""The end-to-end run: raw tables to the modelling table, hold-out metrics,
the saved model and per-user lapse predictions for one run date."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lapsekit.config import SMALL_CATALOGUE, ModelSettings, Settings
from lapsekit.jobs.modelling_table import build_training_set
from lapsekit.jobs.training import plan_prediction_schema
from lapsekit.plans import training as plan
from lapsekit.session import job_dir
from lapsekit.sources.files import read_csv, write_csv
from lapsekit.sources.tables import Inputs


def churn_scoring_run(
    spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE,
    model_settings: ModelSettings | None = None, output_dir: str | None = None,
) -> DataFrame:
    """Builds and writes the modelling table, trains and evaluates, saves the
    model and metrics, and writes predictions; every output of the run date
    is replaced on a rerun."""
    model_settings = model_settings or ModelSettings(run_date=settings.as_of)
    inputs = Inputs.from_dir(spark, tables_dir)
    base = output_dir or job_dir(spark, "scoring_run", inputs.source, settings, model_settings)
    run = os.path.join(base, f"as_of={settings.as_of.isoformat()}")
    table = build_training_set(spark, tables_dir, settings, os.path.join(run, "training_set"))
    result = plan.train_and_evaluate(table, model_settings)
    result.model.write().overwrite().save(os.path.join(run, "model"))
    result.metrics.write.mode("overwrite").parquet(os.path.join(run, "metrics"))
    scores = plan.score_users(result.model, table, model_settings)
    write_csv(scores, os.path.join(run, "predictions"))
    return read_csv(spark, os.path.join(run, "predictions"), plan_prediction_schema())
