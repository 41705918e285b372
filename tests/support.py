"""Test helpers for collecting Spark and DuckDB results in a common format and comparing them."""

import contextlib
import importlib
import io
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from moodline.sources.tables import SCHEMAS, table_path


def collect_rows(result):
    """Collect a DataFrame or Arrow table as dicts, packing word vectors into bytes for fast comparison."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    for index, field in enumerate(table.schema):
        if pa.types.is_list(field.type) and field.type.value_type == pa.float32():
            packed = [vector.values.to_numpy().tobytes() for vector in table[index]]
            table = table.set_column(index, field.name, pa.array(packed, pa.binary()))
    return table.to_pylist()


def read_table_rows(data_dir, table_name):
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return collect_rows(pa.table(connection.sql(sql)))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row):
    exact_values = [
        repr(_normalize_value(value))
        for value in row.values()
        if not isinstance(value, float | list)
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(left, right, tolerance):
    if isinstance(left, list) and isinstance(right, list):
        return left == right or (
            len(left) == len(right)
            and all(_values_match(a, b, tolerance) for a, b in zip(left, right))
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and _normalize_value(left) == _normalize_value(
        right
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that columns and rows match, ignoring row order and comparing floats with a relative tolerance."""
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert list(row) == list(expected_row)
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"in {row}"


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate ``expression(column)`` on each input value and return the results."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [
        row["result"]
        for row in collect_rows(df.select(expression(df["value"]).alias("result")))
    ]


def group_rows(rows, *keys):
    """Group rows into a dict keyed by one column's value, or by a tuple for multiple columns."""
    groups = {}
    for row in rows:
        groups.setdefault(
            tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]], []
        ).append(row)
    return groups


def select_columns(rows, *names):
    """Return the rows with only the named columns."""
    return [{name: row[name] for name in names} for row in rows]


def get_reference_sql(query):
    """Return the reference SQL for a built-in query, or None if it has none."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def write_rows(path, rows, like):
    """Write rows as a Parquet file with the schema of the table at ``like``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pq.ParquetDataset(like).schema), path)


def get_physical_plan(df):
    """Return the formatted physical plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
