"""Helpers for building test inputs and comparing results."""

import json
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from backboard.sources.database import EXPORTED_TABLES, export_path

NOW = datetime(2024, 2, 1, tzinfo=timezone.utc)


def arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Missing dict keys become nulls."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema: StructType | str, rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def event(event_id, game_id=1, run_id=17, **changes) -> dict:
    """Build a valid ingested shot event, with ``changes`` overriding the defaults."""
    defaults = {
        "type": "SHOT",
        "player_id": 7,
        "period": 1,
        "result": 1,
        "x": 3.0,
        "y": 4.0,
        "shot_type": "2pt",
    }
    return {
        **defaults,
        "event_id": event_id,
        "game_id": game_id,
        "run_id": run_id,
        "date": date(2024, 1, 1),
        **changes,
    }


def shot(shot_id, game_id=1, **changes) -> dict:
    """Build a complete source shot row, with ``changes`` overriding the defaults."""
    defaults = {
        "player_id": 7,
        "result": 1,
        "x": 20.0,
        "y": 8.0,
        "shot_type": "2pt",
        "period": 1,
        "time": "0:01:00",
    }
    score_fields = {
        "score_after_shot": "2:0",
        "score_differential_after_shot": 2,
        "score_differential_before_shot": 0,
    }
    return {"id": shot_id, "game_id": game_id, **defaults, **score_fields, **changes}


def shot_json(event_id, game_id=1, run_id=17, **changes) -> str:
    fields = event(event_id, game_id, run_id, **changes)
    return json.dumps({name: value for name, value in fields.items() if name != "date"})


def marker_json(game_id=1, run_id=17, **fields) -> str:
    return json.dumps(
        {"type": "RUN_END", "run_id": run_id, "game_id": game_id, **fields}
    )


def make_message_rows(values, first_offset=1) -> list[tuple]:
    """Build topic rows for the given payloads, timestamped one second apart."""
    return [
        (offset, None, value, NOW + timedelta(seconds=offset))
        for offset, value in enumerate(values, first_offset)
    ]


def write_files(root: Path, files: dict[str, list[str]]) -> None:
    """Write text files under ``root`` to simulate an external writer."""
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("\n".join(lines))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    table = _sort_table((df.select(*columns) if columns else df).toArrow())
    return list(zip(*(column.to_pylist() for column in table.columns)))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the exported tables loaded."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in EXPORTED_TABLES:
        connection.read_parquet(export_path(data_dir, name)).create(name)
    return connection


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-11,
                atol=1e-11,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), (
                name,
                next((a, b) for a, b in zip(actual_col, expected_col) if a != b),
            )


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype


def _columns(table: pa.Table) -> list[tuple]:
    return [(field.name, _normalize_type(field.type)) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    table = table.cast(pa.schema(_columns(table)))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields], null_placement="at_start"
    )


@contextmanager
def settings(spark, values: dict):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
