"""Helpers for building small inputs and comparing results."""

import io
import json
from contextlib import redirect_stdout
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from blockwatt.schemas import MEASURES
from blockwatt.sources.datasets import SCHEMAS


def at(day: int = 1, hour: float = 0, month: int = 1) -> datetime:
    """Return a UTC timestamp in 2022. Days past the end of the month roll over into the next."""
    return datetime(2022, month, 1, tzinfo=UTC) + timedelta(days=day - 1, hours=hour)


def january_date(day: int) -> date:
    """Return the given day of January 2022. January 1 is a Saturday."""
    return at(day).date()


def arrow_table(schema, records) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def create_df(spark, schema, records):
    return spark.createDataFrame(arrow_table(schema, records), schema)


def rows(df, *columns) -> list[tuple]:
    """Collect the selected columns (default: all) as sorted tuples, nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def physical_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def write_tables(data_dir: Path, **tables) -> str:
    """Write every table to the data directory as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_reading(building_id, ts, value, **overrides) -> dict:
    record = {
        "building_id": building_id,
        "meter_type": "power",
        "ts": ts,
        "meter_value": value,
    }
    return {**record, "row_id": "r", **overrides}


def make_building(site_id, building_id, **overrides) -> dict:
    numeric_fields = {"square_feet": 900, "floor_count": 2, "year_built": 1990}
    latent_fields = {"latent_y": 10, "latent_s": 3.0, "latent_r": 1}
    ids = {"site_id": site_id, "building_id": building_id, "row_id": "r"}
    return {
        **ids,
        "primary_use": "Office",
        **numeric_fields,
        **latent_fields,
        **overrides,
    }


def make_observation(site_id, ts, temperature=10.0, **overrides) -> dict:
    measures = {**dict.fromkeys(MEASURES, 1.0), "air_temperature": temperature}
    return {"site_id": site_id, "ts": ts, **measures, **overrides}


def weather_message(site_id, ts, temperature=10.0, **overrides) -> dict:
    fields = make_observation(site_id, ts, temperature, month=ts.month, season_peak=0)
    return {
        "timestamp": fields.pop("ts"),
        "weather_ts": int(ts.timestamp()),
        **fields,
        **overrides,
    }


def block_message(
    site_id, building_id, day, hour_block, energy, /, **overrides
) -> dict:
    """Build a forecast message with the fields of both forecast feeds."""
    return {
        "record_key": f"{building_id}|{january_date(day)}|{hour_block}",
        "site_id": site_id,
        "building_id": building_id,
        "date": january_date(day),
        "hour_block": hour_block,
        "prediction": energy,
        "energy_consumption_6h": energy,
        "event_time": at(day),
        **overrides,
    }


def site_day_message(site_id, day, total, /, **overrides) -> dict:
    ids = {
        "record_key": f"{site_id}|{january_date(day)}",
        "site_id": site_id,
        "date": january_date(day),
    }
    return {**ids, "daily_consumption_site": total, "event_time": at(day), **overrides}


def message_log(values, first_seq: int = 1) -> list[dict]:
    """Build messages in arrival order. Dicts are serialized as JSON; other values are unchanged."""
    payloads = (
        (
            json.dumps(value, default=lambda dt: dt.isoformat())
            if isinstance(value, dict)
            else value
        )
        for value in values
    )
    return [
        {"seq": seq, "msg_key": "key", "msg_value": payload, "broker_ts": at()}
        for seq, payload in enumerate(payloads, first_seq)
    ]


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run DuckDB SQL with the tables in the data directory registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order, with a 1e-9 float tolerance."""
    actual, expected = _canonicalize_table(actual), _canonicalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        matches = _same_values(actual[name], expected[name])
        if not matches.all():
            actual_row, expected_row = (
                t.slice(int(matches.argmin()), 1).to_pylist()
                for t in (actual, expected)
            )
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} rows\n{actual_row}\n{expected_row}"
            )


def _canonicalize_table(table: pa.Table) -> pa.Table:
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])


def _same_values(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    if not pa.types.is_floating(left.type):
        pairs = () if left.equals(right) else zip(left.to_pylist(), right.to_pylist())
        return np.array([a == b for a, b in pairs], dtype=bool)
    is_close = np.isclose(
        left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
    )
    return is_close & (left.is_null().to_numpy() == right.is_null().to_numpy())
