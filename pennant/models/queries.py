"""Named queries that run the models on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pennant.models import forecast, owners, seasons, styles
from pennant.sources.tables import read_table, read_tables


def salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict pay from batting statistics and return it alongside actual pay for seasons from 2020 on."""
    return seasons.predict_salaries(
        *read_tables(spark, data_dir, "batting", "salaries")
    )


def home_run_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each returning player's home runs from earlier seasons, for the seasons from 2020 on."""
    return seasons.project_home_runs(read_table(spark, data_dir, "batting"))


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each established batter's five nearest neighbours by career rates."""
    return styles.find_similar_batters(read_table(spark, data_dir, "batting"))


def batter_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster established batters into six archetypes by their career rates."""
    return styles.cluster_batters(read_table(spark, data_dir, "batting"))


def owner_tag_prediction(
    spark: SparkSession, data_dir: str, start: date = date(2025, 5, 1)
) -> DataFrame:
    """Train on billing lines before `start` and predict the Owner tag for spend from that date on."""
    return owners.predict_owners(read_table(spark, data_dir, "billing_lines"), start)


def spend_forecast_model(
    spark: SparkSession, data_dir: str, month: date = date(2025, 6, 1)
) -> DataFrame:
    """Forecast each app's daily spend for a month from its prior spend history."""
    return forecast.forecast_month(read_table(spark, data_dir, "billing_lines"), month)
