"""Queries that train models on the warehouse's fact table and score its most recent rows."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from trunkline.models import anomalies, answers, delays, forecast, profiles
from trunkline.models.features import split_by_time
from trunkline.sources.warehouse import read_table, read_tables
from trunkline.workspace import new_job_folder


def answer_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict answer probabilities for the last three days, using a saved model trained on earlier data."""
    facts, geography = read_tables(spark, data_dir, "cdr_fact", "geography_dim")
    train, holdout = split_by_time(facts)
    folder = new_job_folder(spark, "answer-model")
    answers.train_answer_model(train, geography).save(folder)
    return answers.predict_answer_probabilities(
        PipelineModel.load(folder), holdout, geography
    )


def pdd_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict post-dial delays for the last three days, using a model trained on earlier data."""
    facts, geography = read_tables(spark, data_dir, "cdr_fact", "geography_dim")
    train, holdout = split_by_time(facts)
    return delays.predict_delays(
        delays.train_delay_model(train, geography), holdout, geography
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day's forecast and actual hourly calls per customer trunk, for capacity planning."""
    return forecast.backtest_last_day(read_table(spark, data_dir, "cdr_fact"))


def customer_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer trunks into four clusters by daily traffic profile, to show which can share capacity."""
    return profiles.cluster_profiles(
        profiles.daily_profiles(read_table(spark, data_dir, "cdr_fact"))
    )


def unusual_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per vendor trunk and 15-minute window, for triage."""
    return anomalies.unusual_traffic_scores(
        *read_tables(spark, data_dir, "cdr_fact", "release_code_dim")
    )
