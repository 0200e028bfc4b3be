"""Builders for small input tables. All symbols, metrics and API responses are synthetic test data."""

import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quartermill.schemas import INPUT_SCHEMAS

BASE_TIMESTAMP = datetime(2024, 3, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def quarter(number: int) -> date:
    """Return the end date of the given quarter, where 0 is Q1 2010."""
    return date(2010 + (number + 1) // 4, (number + 1) % 4 * 3 + 1, 1) - timedelta(
        days=1
    )


def make_timestamp(seconds: float = 0, days: float = 0) -> datetime:
    return BASE_TIMESTAMP + timedelta(days, seconds)


def make_metric_body(period_type: str = "quarterly", **metrics: Sequence[tuple]) -> str:
    """Build a JSON response body with the given ``(period, v)`` points under each metric key."""
    series = {
        key: [{"period": str(period), "v": v} for period, v in points]
        for key, points in metrics.items()
    }
    return json.dumps({"metricType": "all", "series": {period_type: series}})


def make_profile_body(
    name: object, industry: object = "Tools", market_cap: object = 10.5
) -> str:
    return json.dumps(
        {
            "name": name,
            "industry": industry,
            "marketCapitalization": market_cap,
            "ticker": "IGNORED",
        }
    )


# A valid raw metric response, and deliberately malformed lines: truncated, wrong field type, missing envelope, not JSON.
_ENVELOPE = {
    "response_id": 1,
    "symbol": "A",
    "fetched_at": BASE_TIMESTAMP.isoformat(),
    "status": 200,
}
VALID_LINE = json.dumps(_ENVELOPE | {"body": make_metric_body(eps=[(quarter(0), 1)])})
MALFORMED_LINES = [
    VALID_LINE[:-20],
    VALID_LINE.replace(": 200", ': "fine"'),
    '{"status":200}',
    "garbage",
]


def make_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in map(str.split, schema.split(","))
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write one Parquet file per table to a data directory and return its path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(INPUT_SCHEMAS[table_name], rows),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def append_table_file(data_dir: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Append rows to a table directory as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(INPUT_SCHEMAS[table_name], rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
