"""Read the input tables of a data folder using their declared schemas."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from quartermill.functions.expressions import all_not_null, comma_separated, struct_of
from quartermill.schemas import INPUT_SCHEMAS, REQUIRED_COLUMNS
from quartermill.sources import files
from quartermill.sources.tables import Table

# Maps each supported input file extension to its Spark format.
FORMATS = {"parquet": "parquet", "jsonl": "json"}

# Column added to JSON Lines scans that holds the source file and text of each corrupt record.
CORRUPT_RECORD_COLUMN = "unreadable"

_TASKS_PER_SPLIT = 16


class DataFolder:
    """A folder that stores each table as ``<name>.parquet``, as ``<name>.jsonl`` or as a warehouse table.

    Parquet and JSON Lines inputs may be single files or folders of files, and are unioned if both exist. Any warehouse
    can also be read as a data folder. A warehouse table takes precedence, because load jobs keep it up to date.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def deliveries(self, name: str) -> list[tuple[str, str]]:
        """Return the path and Spark format of each raw input that exists for a table."""
        candidates = (
            (f"{self.path}/{name}.{suffix}", file_format)
            for suffix, file_format in FORMATS.items()
        )
        return [
            (path, file_format)
            for path, file_format in candidates
            if files.exists(self.spark, path)
        ]

    def has(self, name: str) -> bool:
        return bool(self.deliveries(name)) or self._written(name).exists()

    def read(self, name: str) -> DataFrame:
        return drop_corrupt_records(self.scan(name))

    def scan(self, name: str) -> DataFrame:
        """Read a table including its corrupt records, for jobs that handle valid and corrupt rows in one pass."""
        if self._written(name).exists():
            return self._written(name).read()
        if sources := self.deliveries(name):
            return union_scans(
                [scan(self.spark.read, name, *source) for source in sources]
            )
        raise FileNotFoundError(f"{self.path} holds no table {name}")

    def unreadable_lines(self, *names: str) -> list[DataFrame]:
        """Return the corrupt records that ``read`` drops, as one DataFrame per table with JSON Lines input."""
        return [
            corrupt_df
            for name in names
            for corrupt_df in get_corrupt_records(self.scan(name))
        ]

    def facts(self) -> DataFrame:
        return self.read("financial_metrics")

    def companies(self) -> DataFrame:
        return self.read("companies")

    def staged(self) -> DataFrame:
        return self.read("staged_metrics")

    def watchlist(self) -> DataFrame:
        return self.read("watchlist")

    def profile_replies(self) -> DataFrame:
        return self.read("profile_responses")

    def metric_replies(self) -> DataFrame:
        return self.read("metric_responses")

    def land(self, name: str, df: DataFrame) -> None:
        """Append rows to a table as new JSON Lines files."""
        df.write.json(
            f"{self.path}/{name}.jsonl",
            mode="append",
            timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        )

    def _written(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}", INPUT_SCHEMAS.get(name))


def scan(
    reader: DataFrameReader | DataStreamReader, name: str, path: str, file_format: str
) -> DataFrame:
    """Read one raw input of a table.

    JSON records that are malformed, mistyped or missing a required column are flagged in ``CORRUPT_RECORD_COLUMN``.
    """
    if file_format != "json" or name not in INPUT_SCHEMAS:
        return reader.load(path, file_format, INPUT_SCHEMAS.get(name))
    raw_df = reader.load(
        path,
        file_format,
        f"{INPUT_SCHEMAS[name]}, torn string",
        columnNameOfCorruptRecord="torn",
    )
    columns = raw_df.columns[:-1]
    is_valid = f"torn IS NULL AND {all_not_null(column for column in columns if column in REQUIRED_COLUMNS)}"
    corrupt_record = struct_of(
        file="_metadata.file_path",
        line=f"coalesce(torn, to_json(struct({comma_separated(*columns)})))",
    )
    return raw_df.selectExpr(
        *columns, f"if({is_valid}, NULL, {corrupt_record}) AS {CORRUPT_RECORD_COLUMN}"
    )


def union_scans(scans: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), scans
    )


def drop_corrupt_records(df: DataFrame) -> DataFrame:
    return (
        df.filter(f"{CORRUPT_RECORD_COLUMN} IS NULL").drop(CORRUPT_RECORD_COLUMN)
        if CORRUPT_RECORD_COLUMN in df.columns
        else df
    )


def get_corrupt_records(df: DataFrame) -> list[DataFrame]:
    """Return the ``file`` and ``line`` of a scan's corrupt records, as a list with one DataFrame.

    The list is empty if the scan has no corrupt record column.
    """
    return (
        [df.dropna(subset=CORRUPT_RECORD_COLUMN).select(f"{CORRUPT_RECORD_COLUMN}.*")]
        if CORRUPT_RECORD_COLUMN in df.columns
        else []
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle. Large scans are returned without a shuffle.

    Response bodies compress tenfold and are expensive to parse, so even a small file is a lot of work for one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    return (
        df.repartition(min(cores, _TASKS_PER_SPLIT * num_partitions))
        if 0 < 2 * num_partitions <= cores
        else df
    )
