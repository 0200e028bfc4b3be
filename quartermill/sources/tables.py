"""Warehouse tables stored as plain Parquet, with one numbered folder per commit.

If a job fails, an in-place Parquet overwrite loses the table and an append can leave partial output. Each commit is
therefore written to a new folder: a full ``snapshot``, an ``addition`` (append), or a ``fold`` (compaction of the
preceding appends). A commit becomes visible once it contains ``_SUCCESS``. Commits are immutable and never deleted, so
an interrupted write leaves the table unchanged, and a job can read the table that it is replacing.

Tables support one writer at a time, using optimistic concurrency control. A commit is rejected if another started after
it, or finished after this writer read the table, since their keys and ids may conflict. No lock is held, so a failed
job never blocks other writers.
"""

import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quartermill.operators.keys import last_per_key
from quartermill.sources import files

# Number of uncompacted appends at which a merged table compacts them into one folder.
MAX_COMMITS = 64

_COMMIT_NAME = re.compile(r"[0-9]{10}-(snapshot|fold|addition)")
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

Transformation = Callable[[DataFrame], DataFrame]

logger = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """A commit conflicted with another job's write. The rejected rows are not committed, and the job can be retried."""


class Table:
    """A table that supports append and overwrite. With a declared schema, it reads as empty until the first write."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._folders_read: list[str] | None = None

    def folders(self) -> list[str]:
        """Return the active commit folders: the latest snapshot, later compactions, and uncompacted appends."""
        active_folders, is_compacted = [], False
        for name in reversed(self._commit_names()):
            if is_compacted and name.endswith("addition"):
                continue
            if files.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                active_folders.append(f"{self.path}/{name}")
                is_compacted |= name.endswith("fold")
                if name.endswith("snapshot"):
                    break
        return active_folders[::-1]

    def exists(self) -> bool:
        return bool(self.folders())

    def read(self, after_commit: int = 0) -> DataFrame:
        """Read the current table, or only data written after ``after_commit``. Future commits do not affect the result."""
        active_folders = self.folders()
        if self._folders_read is None:
            self._folders_read = active_folders
        if folders := [
            folder
            for folder in active_folders
            if _parse_commit_number(folder) > after_commit
        ]:
            return (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            ).parquet(*folders)
        if self.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return create_empty_df(self.spark, self.schema)

    def replace(self, rows: DataFrame, **write_options: int | str) -> DataFrame:
        """Overwrite the table with a new snapshot, and return the written rows."""
        return self._commit(rows, "snapshot", write_options)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append to the table, and return the written rows."""
        return self._commit(rows, "addition", {})

    def append_absent(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Append and return only the rows whose key is not already in the table."""
        if self.exists():
            self.fold(lambda df: df, MAX_COMMITS)
            rows = rows.join(self.read(), list(key), "left_anti").selectExpr(
                *rows.columns
            )
        else:
            self._folders_read = []
        return self.append(rows)

    def fold(self, reduce_fn: Transformation, min_appends: int) -> None:
        """Compact appends into one folder with ``reduce_fn`` once ``min_appends`` accumulate. Older data is untouched."""
        append_folders = [
            folder for folder in self.folders() if folder.endswith("addition")
        ]
        if len(append_folders) >= min_appends:
            self._commit(
                reduce_fn(
                    self.read(after_commit=_parse_commit_number(append_folders[0]) - 1)
                ),
                "fold",
                {},
            )

    def last_commit(self) -> int:
        """Return the highest commit number, including unfinished commits, or 0 if there are none."""
        return max(map(_parse_commit_number, self._commit_names()), default=0)

    def last_finished_commit(self) -> int:
        return max(map(_parse_commit_number, self.folders()), default=0)

    def is_replaced_since(self, commit: int) -> bool:
        """Return whether the table was overwritten after ``commit``, which may have changed or deleted existing rows."""
        return any(
            folder.endswith("snapshot") and _parse_commit_number(folder) > commit
            for folder in self.folders()
        )

    def next_folder(self, commit_type: str) -> str:
        return f"{self.path}/{self.last_commit() + 1:010d}-{commit_type}"

    def _commit(
        self, rows: DataFrame, commit_type: str, write_options: dict[str, int | str]
    ) -> DataFrame:
        folder, folders_read, self._folders_read = (
            self.next_folder(commit_type),
            self._folders_read,
            None,
        )
        if not files.touch(self.spark, f"{folder}/_CLAIMED"):
            raise ConcurrentWriteError(f"another job is writing {folder}")
        rows.write.options(**_WRITE_OPTIONS, **write_options).parquet(
            folder, mode="append"
        )
        has_concurrent_commit = (
            sum(
                _parse_commit_number(name) >= _parse_commit_number(folder)
                for name in self._commit_names()
            )
            > 1
        )
        if has_concurrent_commit or (
            folders_read is not None and folders_read != self.folders()
        ):
            raise ConcurrentWriteError(
                f"another job wrote to {self.path} meanwhile; run this one again"
            )
        files.touch(self.spark, f"{folder}/_SUCCESS")
        logger.info("wrote %s", folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def _commit_names(self) -> list[str]:
        return [
            name
            for name in files.list_folder(self.spark, self.path)
            if _COMMIT_NAME.fullmatch(name)
        ]


class MergedTable:
    """A merge-on-read table with one row per key, updated by appending only the incoming rows to its ``log``.

    ``reduce_fn`` is applied on read and must return one row per key with the same columns. If it is idempotent and
    order-independent, like min or max, then so are merges into the table. Files are sorted by the ``sorted_by`` column,
    so filters on it can skip most Parquet pages.
    """

    def __init__(
        self,
        log: Table,
        reduce_fn: Transformation,
        sorted_by: str = "symbol",
        max_commits: int = MAX_COMMITS,
    ):
        self.log = log
        self.reduce = reduce_fn
        self.sorted_by = sorted_by
        self.max_commits = max_commits

    def exists(self) -> bool:
        return self.log.exists()

    def read(self, key_filter: Transformation | None = None) -> DataFrame:
        """Read the current rows. ``key_filter`` runs before the reduction and must keep or drop all rows of a key."""
        return self.reduce(
            key_filter(self.log.read()) if key_filter else self.log.read()
        )

    def merge(self, rows: DataFrame) -> DataFrame:
        """Write to the log, and return the written rows. Automatic compaction rewrites each row at most once."""
        self.fold()
        write = self.log.append if self.exists() else self.log.replace
        return write(rows.sortWithinPartitions(self.sorted_by))

    def fold(self) -> None:
        self.log.fold(self._clustered, self.max_commits)

    def compact(self) -> None:
        """Rewrite the whole table as a single snapshot, dropping superseded rows."""
        self.log.replace(self._clustered(self.log.read()))

    def _clustered(self, rows: DataFrame) -> DataFrame:
        return self.reduce(rows).orderBy(self.sorted_by)


class KeyedTable:
    """A merge-on-read table with last-write-wins upserts and tombstone deletes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        max_commits: int = MAX_COMMITS,
    ):
        log = Table(spark, path, f"{schema}, revision bigint, withdrawn boolean")
        self._versions = MergedTable(
            log, lambda rows: last_per_key(rows, key, ["revision"]), key[0], max_commits
        )

    def exists(self) -> bool:
        return self._versions.exists()

    def read(self, key_filter: Transformation | None = None) -> DataFrame:
        return (
            self._versions.read(key_filter)
            .filter("NOT withdrawn")
            .drop("revision", "withdrawn")
        )

    def upsert(self, rows: DataFrame, withdraw_if: str = "false") -> None:
        """Upsert rows, which must have unique keys. Rows matching the SQL condition ``withdraw_if`` delete their key."""
        revision = self._versions.log.last_commit() + 1
        self._versions.merge(
            rows.selectExpr(
                "*", f"bigint({revision}) AS revision", f"{withdraw_if} AS withdrawn"
            )
        )

    def compact(self) -> None:
        self._versions.compact()


class HighWatermark:
    """The highest sequence number that a job has allocated or processed, stored in the names of empty marker files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def position(self) -> int | None:
        return max(map(int, files.list_folder(self.spark, self.path)), default=None)

    def advance(self, position: int) -> None:
        files.touch(self.spark, f"{self.path}/{position}")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def _parse_commit_number(commit: str) -> int:
    return int(commit.rpartition("/")[2].partition("-")[0])
