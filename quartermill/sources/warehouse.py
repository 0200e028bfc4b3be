"""The warehouse directory where jobs store their tables."""

from collections.abc import Sequence

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from quartermill.schemas import INPUT_SCHEMAS, CORRUPT_RECORDS_SCHEMA
from quartermill.sources import files
from quartermill.sources.inputs import DataFolder
from quartermill.sources.scratch import new_scratch_path
from quartermill.sources.tables import HighWatermark, KeyedTable, Table, create_empty_df


class Warehouse:
    """Named tables under one path; without a path, under a new one in ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            str(path).rstrip("/") if path else new_scratch_path(spark, "warehouse")
        )

    def table(self, name: str, schema: str | None = None) -> Table:
        return Table(
            self.spark, f"{self.path}/{name}", schema or INPUT_SCHEMAS.get(name)
        )

    def keyed_table(
        self, name: str, schema: str, key_columns: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/{name}", schema, key_columns)

    def bookmark(self, name: str) -> HighWatermark:
        return HighWatermark(self.spark, f"{self.path}/bookmarks/{name}")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the written rows."""
        return self.table(name).replace(df)

    def quarantine_lines(self, corrupt_dfs: Sequence[DataFrame]) -> None:
        """Append corrupt input records and their source files to ``unreadable_lines``, skipping duplicates."""
        for df in corrupt_dfs:
            self.table("unreadable_lines", CORRUPT_RECORDS_SCHEMA).append_absent(
                df.distinct(), df.columns
            )

    def of_symbol(self, symbol: str | None) -> "Warehouse":
        """Return an isolated warehouse for a single-symbol run, or this warehouse if ``symbol`` is None."""
        return (
            self
            if symbol is None
            else Warehouse(
                self.spark, f"{self.path}/by_symbol/{files.get_symbol_folder(symbol)}"
            )
        )

    def save_model(self, name: str, model: MLWritable) -> None:
        """Save an MLlib model as the latest version under ``name``."""
        folder = self.table(name).next_folder("snapshot")
        model.save(folder)
        files.touch(self.spark, f"{folder}/_SUCCESS")

    def model_path(self, name: str) -> str:
        """Return the path of the latest fully saved version of a model."""
        if folders := self.table(name).folders():
            return folders[-1]
        raise FileNotFoundError(f"{self.path} holds no model {name}")

    def adopt(self, name: str, data: DataFolder) -> Table:
        """Get or create the named table. A new table is seeded from the data folder if available, otherwise empty."""
        table = self.table(name)
        if not table.exists():
            table.replace(self.current_rows(name, data))
        return table

    def current_rows(self, name: str, data: DataFolder) -> DataFrame:
        """Return the rows ``adopt`` would leave in the table without writing them, for jobs about to overwrite it."""
        if self.table(name).exists():
            return self.table(name).read()
        return (
            data.read(name)
            if data.has(name)
            else create_empty_df(self.spark, INPUT_SCHEMAS[name])
        )
