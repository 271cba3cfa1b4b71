"""Shared test helpers: brute-force mining, DataFrame builders and comparison with DuckDB."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cobuy.operators.baskets import PURCHASES_SCHEMA
from cobuy.plans.limits import BROADCAST_ROWS, EXPANSION_ROWS, WIDE_BASKET_ITEMS

LARGE_DATA_SETTINGS = {
    BROADCAST_ROWS.key: "0",
    WIDE_BASKET_ITEMS.key: "4",
    EXPANSION_ROWS.key: "200",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=offset)


def create_baskets_df(
    spark: SparkSession, baskets: Iterable, item_type: str = "BIGINT"
) -> DataFrame:
    """Create a baskets DataFrame. All rows share one ID, since results must not depend on IDs."""
    rows = [("same", None if items is None else list(items)) for items in baskets]
    return _create_df(spark, rows, f"basket_id STRING, items ARRAY<{item_type}>")


def create_itemsets_df(spark: SparkSession, itemsets: Mapping | Iterable) -> DataFrame:
    """Create a ``k, itemset, support`` DataFrame. Support is 1 unless given by a mapping."""
    entries = (
        itemsets.items()
        if isinstance(itemsets, Mapping)
        else ((s, 1) for s in itemsets)
    )
    rows = [(len(itemset), list(itemset), support) for itemset, support in entries]
    return _create_df(spark, rows, "k INT, itemset ARRAY<BIGINT>, support BIGINT")


def create_purchases_df(spark: SparkSession, visits: Iterable[tuple]) -> DataFrame:
    """Create a purchases DataFrame from ``(day, customer, articles[, received_day])`` tuples."""
    rows = [
        (
            day(purchase_day),
            customer,
            article,
            None,
            1,
            datetime.combine(day(received_day), time(12)),
        )
        for purchase_day, customer, articles, *received_days in visits
        for received_day in received_days or [purchase_day]
        for article in articles
    ]
    return _create_df(spark, rows, PURCHASES_SCHEMA)


def generate_baskets(
    seed: int, count: int = 60, num_items: int = 14
) -> list[list | None]:
    """Generate unsorted baskets with a hot item, duplicate items and rows, nulls and two wide baskets."""
    rng = random.Random(seed)
    baskets = [
        rng.choices(range(-2, num_items - 2), k=rng.randint(0, 6))
        + [0] * (rng.random() < 0.4)
        for _ in range(count)
    ]
    wide_baskets = [
        rng.sample(range(-2, 2 * num_items), num_items + 3) for _ in range(2)
    ]
    return [*baskets, *baskets[:5], *wide_baskets, None, [], [None], [3, None, 3, 1]]


def generate_visits(seed: int, count: int = 120) -> list[tuple]:
    """Generate ``(day, customer, articles)`` tuples with customer skew, null IDs and split baskets."""
    rng = random.Random(seed)
    customers = [None, "c0", "c0", *(f"c{number}" for number in range(12))]
    articles = [None, *range(1, 9)]
    return [
        (
            5 * rng.randrange(10),
            rng.choice(customers),
            rng.choices(articles, k=rng.randint(1, 5)),
        )
        for _ in range(count)
    ]


def group_visits_into_baskets(visits: Iterable[tuple]) -> dict[tuple, set]:
    """Group distinct articles by day and customer, skipping null customers and articles."""
    baskets = {}
    for purchase_day, customer, articles, *_ in visits:
        for article in articles:
            if customer is not None and article is not None:
                baskets.setdefault((purchase_day, customer), set()).add(article)
    return baskets


def count_subsets(baskets: Iterable, max_size: int) -> Counter:
    """Count the support of every subset of up to ``max_size`` items by brute force."""
    counts = Counter()
    for items in baskets:
        distinct_items = sorted(set(items or ()) - {None})
        for size in range(1, max_size + 1):
            counts.update(combinations(distinct_items, size))
    return counts


def brute_force_itemsets(
    baskets: Iterable, min_count: int, max_size: int
) -> dict[tuple, int]:
    counts = count_subsets(baskets, max_size)
    return {
        itemset: support for itemset, support in counts.items() if support >= min_count
    }


def collect_by_itemset(df: DataFrame, *columns: str) -> dict:
    """Map each ``itemset``, which must be unique, to a column value or a tuple of values."""
    rows = df.select("itemset", *(columns or ["support"])).collect()
    by_itemset = {
        tuple(row[0]): row[1] if len(row) == 2 else tuple(row[1:]) for row in rows
    }
    assert len(by_itemset) == len(rows)
    return by_itemset


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return _sort_rows(df.select(*(columns or df.columns)).collect())


def write_files(directory: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write each text file's lines under ``directory`` and return the directory path."""
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def read_sorted_lines(directory: Path) -> list[str]:
    """Return the sorted lines of all part files in ``directory``."""
    return sorted(
        line
        for part in directory.glob("part*")
        for line in part.read_text().splitlines()
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``directory``, recursively."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def query_tables(data_dir: Path | str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, data_dir: Path | str, sql: str) -> int:
    """Assert that column names, types and rows match the DuckDB result; return the row count."""
    expected = query_tables(data_dir, sql)
    assert df.columns == expected.columns
    actual_types = [_DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in df.dtypes]
    assert actual_types == [str(column_type) for column_type in expected.types]
    actual_rows = _sort_rows(df.collect())
    expected_rows = _sort_rows(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx_row = tuple(map(_approx_if_float, expected_row))
            assert actual_row == approx_row, f"{actual_row} is not {expected_row}"
    return len(actual_rows)


def _create_df(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame via Arrow so downstream jobs can read it without a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _approx_if_float(value: object) -> object:
    return pytest.approx(value, rel=1e-7) if isinstance(value, float) else value


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
