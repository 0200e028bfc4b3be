"""Read, compact and query the tables of a data folder or warehouse by name."""

import re

from pyspark.sql import DataFrame, SparkSession

from quartermill.plans.features import publish_views, stored_features
from quartermill.sources import files
from quartermill.sources.inputs import DataFolder
from quartermill.sources.warehouse import Warehouse
from quartermill.streaming import features, monitoring, tables

# Merge-on-read tables, updated by appending row versions, mapped to the function that resolves those versions.
MAINTAINED_TABLES = {
    "features": stored_features,
    "streamed_features": features.streamed_features,
    "streamed_forecasts": features.streamed_forecasts,
    "fetch_health": monitoring.fetch_health,
    "rate_limit_bursts": monitoring.rate_limit_bursts,
    "first_reported_metrics": tables.first_reported_metrics,
    "latest_metrics": tables.latest_metrics,
    "current_profiles": tables.current_profiles,
    "restatement_alerts": tables.restatement_alerts,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current rows of an input table or of any table that a job has written."""
    if name in MAINTAINED_TABLES:
        return MAINTAINED_TABLES[name](Warehouse(spark, data_dir)).read()
    return DataFolder(spark, data_dir).read(name)


def compact_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Compact a warehouse table into one snapshot to speed up reads after many small loads or batches.

    For tables maintained by streams or the feature refresh, this also drops superseded row versions.
    """
    warehouse = Warehouse(spark, data_dir)
    table = warehouse.table(name)
    if len(table.folders()) > 1 and name in MAINTAINED_TABLES:
        MAINTAINED_TABLES[name](warehouse).compact()
    elif len(table.folders()) > 1:
        table.replace(table.read())
    return read_table(spark, data_dir, name)


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run Spark SQL over a folder's tables and the views ``v_preprocessed_data`` and ``v_model_features``."""
    data_folder = DataFolder(spark, data_dir)
    if data_folder.has("financial_metrics"):
        publish_views(data_folder.facts())
    for name in set(re.findall(r"\w+", statement.lower())):
        if data_folder.has(name) or (
            name in MAINTAINED_TABLES
            and files.exists(spark, f"{data_folder.path}/{name}")
        ):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return spark.sql(statement)
