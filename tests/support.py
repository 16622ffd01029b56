"""Helpers for building test tables and comparing results."""

import importlib
import importlib.util
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from halfstar.jobs import discover_jobs
from halfstar.session import create_small_dataframe
from halfstar.sources import filesystem
from halfstar.sources.tables import SCHEMAS

JOBS = discover_jobs()

# Disable spilling so a runaway query fails instead of filling the disk.
_DUCKDB_LIMITS = {"memory_limit": "6GB", "temp_directory": ""}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def _load_sql_statement(job_name):
    module = f"{JOBS[job_name].__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), job_name.upper(), None
    )


SQL_STATEMENTS = {
    name: statement for name in JOBS if (statement := _load_sql_statement(name))
}


def make_ratings_df(spark, rows):
    """Build a ratings DataFrame from ``(user, item, rating)`` or ``(user, item, rating, epoch)`` tuples."""
    return create_small_dataframe(
        spark, [(*row, None)[:4] for row in rows], SCHEMAS["ratings"]
    )


def add_input_file(data_dir, table_name, rows):
    """Append one Parquet part file to an input table's directory."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[table_name].split(","))
        ]
    )
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    file_name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Streaming queries ignore hidden files, so write to one and rename it to prevent partial reads.
    pq.write_table(table, table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_inputs(data_dir, **tables):
    """Write all input tables, leaving unspecified tables empty."""
    for name in SCHEMAS:
        add_input_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the input tables and return an Arrow table."""
    with duckdb.connect(config=_DUCKDB_LIMITS) as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(statement))


def collect_sorted_rows(frame):
    """Collect a DataFrame's rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, frame.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(frame):
    """Return the physical plan as formatted ``explain`` output."""
    return frame.sparkSession._jvm.PythonSQLUtils.explainString(
        frame._jdf.queryExecution(), "formatted"
    )


def check_plan(frame):
    """Assert that the plan has no Cartesian product, broadcast nested loop join or row-at-a-time Python UDF."""
    plan = frame._jdf.queryExecution().executedPlan().toString()
    violations = [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
    assert not violations, f"the plan does not scale: {violations}"


def get_shuffled_columns(frame):
    """Return the set of column names for each shuffle exchange in the physical plan of ``frame``."""
    plan = frame._jdf.queryExecution().executedPlan()
    stack = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    shuffled_columns = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            shuffled_columns.append(set(node.schema().fieldNames()))
        stack.extend(node.children().apply(n) for n in range(node.children().size()))
    return shuffled_columns


@contextmanager
def watching_actions(watch):
    """Call ``watch`` with each DataFrame before it is written to Parquet or collected."""

    def wrap_action(action, get_df):
        def wrapper(instance, *args, **kwargs):
            watch(get_df(instance))
            return action(instance, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            wrap_action(DataFrameWriter.parquet, lambda writer: writer._df),
        )
        for name in ("collect", "toArrow"):
            patch.setattr(
                DataFrame,
                name,
                wrap_action(getattr(DataFrame, name), lambda frame: frame),
            )
        yield


def fit_reference_bias_model(train, lam_item, lam_user=None):
    """Fit the bias model in pure Python and return ``mu`` and the ``b_i`` and ``b_u`` dictionaries.

    ``lam_item`` may be a callable that takes the sum of an item's residuals.
    """
    mu = sum(row[2] for row in train) / len(train)
    by_item = defaultdict(list)
    by_user = defaultdict(list)
    for _, item, rating, *_ in train:
        by_item[item].append(rating - mu)
    get_item_lambda = lam_item if callable(lam_item) else lambda _: lam_item
    b_i = {
        item: sum(residuals) / (len(residuals) + get_item_lambda(sum(residuals)))
        for item, residuals in by_item.items()
    }
    for user, item, rating, *_ in train:
        by_user[user].append(rating - mu - b_i[item])
    lam = lam_item if lam_user is None else lam_user
    return (
        mu,
        b_i,
        {
            user: sum(residuals) / (len(residuals) + lam)
            for user, residuals in by_user.items()
        },
    )


def assert_same_table(actual, expected):
    """Assert that schemas and rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = (_sort_table(table) for table in (actual, expected))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            left, right = (
                table[name].drop_null().to_numpy() for table in (actual, expected)
            )
            np.testing.assert_allclose(
                left, right, rtol=1e-10, atol=1e-9, equal_nan=False, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def _sort_table(table):
    table = table if isinstance(table, pa.Table) else table.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, types, strict=True)))
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_commit(monkeypatch, version):
    """Abort the job after writing the bundle whose path contains ``version``, but before its commit marker."""
    mark_completed = filesystem.mark_completed

    def commit_or_abort(spark, folder):
        if version in folder:
            raise Stopped
        mark_completed(spark, folder)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(filesystem, "mark_completed", commit_or_abort)
        yield
