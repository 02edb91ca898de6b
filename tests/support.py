"""Helpers for comparing Spark results with expected rows and discovering queries and their reference implementations."""

import importlib
import inspect
import io
import math
import pkgutil
from contextlib import redirect_stdout
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chaintally.functions.hashes import hex_encode_binary_columns


def find_public_functions(package_name: str, first_parameter: str) -> dict:
    """Return the public functions defined in a package's modules that take `first_parameter` first, keyed by name."""
    package = importlib.import_module(package_name)
    functions = {}
    for module_info in pkgutil.iter_modules(package.__path__):
        module = importlib.import_module(f"{package_name}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_definition
                and next(iter(inspect.signature(function).parameters), None)
                == first_parameter
            ):
                functions[name] = function
    return functions


def create_df(spark: SparkSession, columns: str, rows) -> DataFrame:
    """Create a DataFrame from `rows` with the space-separated `columns`. Integers are inferred as bigint."""
    return spark.createDataFrame(
        pa.table(dict(zip(columns.split(), map(list, zip(*rows)), strict=True)))
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _plain(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_plain, value))
    return int(value) if isinstance(value, Decimal) else value


def _sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def collect_sorted_rows(result) -> list[tuple]:
    """Return rows as sorted tuples, converting decimals to integers and hex-encoding a DataFrame's binary columns."""
    rows = (
        hex_encode_binary_columns(result).collect()
        if isinstance(result, DataFrame)
        else result
    )
    return sorted(map(_plain, rows), key=_sort_key)


def _agree(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9)
    return found == expected


def assert_same_rows(found, expected) -> None:
    """Assert that the rows are equal as multisets. Doubles use a tolerance because summation order can vary."""
    found = collect_sorted_rows(found)
    expected = collect_sorted_rows(expected)
    for found_row, expected_row in zip(found, expected):
        rows_match = len(found_row) == len(expected_row) and all(
            map(_agree, found_row, expected_row)
        )
        assert (
            rows_match
        ), f"{found_row} is not {expected_row}; {len(found)} rows found, {len(expected)} expected"
    assert len(found) == len(expected)
