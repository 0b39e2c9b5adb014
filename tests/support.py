"""Test helpers for building small DataFrames and comparing results."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from stratafit.model import Model
from stratafit.plans.summaries import create_local_dataframe
from stratafit.sources.tables import SCHEMAS

Vectors = dict[tuple[str, int], np.ndarray]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def make_ratings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(
        spark, rows, "user_id bigint, item_id bigint, rating double"
    )


def make_model(spark: SparkSession, vectors: Vectors) -> Model:
    rows = [
        (side, id_, [float(x) for x in vector])
        for (side, id_), vector in vectors.items()
    ]
    vectors_df = create_local_dataframe(
        spark, rows, "side string, id bigint, features array<double>"
    )
    return Model(vectors_df, len(rows[0][2]))


def collect_vectors(model: Model) -> Vectors:
    rows = model.vectors.collect()
    vectors = {(row.side, row.id): np.array(row.features) for row in rows}
    assert len(vectors) == len(rows)
    return vectors


def assemble_vectors(elements_df: DataFrame, column: str = "value") -> Vectors:
    """Assemble vectors from a long-format DataFrame with one row per (side, id, factor)."""
    rows = collect_rows(elements_df.select("side", "id", "factor", column))
    vectors = {}
    for side, id_, factor, value in sorted(rows):
        vector = vectors.setdefault((side, id_), [])
        assert factor == len(vector)
        vector.append(value)
    return {key: np.array(vector) for key, vector in vectors.items()}


def collect_rows(table: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.toArrow().columns)))


def read_published_text(path: Path) -> str:
    """Concatenate a directory's non-hidden files in name order, as an external reader would."""
    parts = [part.read_text() for part in sorted(Path(path).glob("[!_.]*"))]
    assert all(part.endswith("\n") for part in parts if part)
    return "".join(parts)


def assert_same_vectors(
    actual: Vectors, expected: Vectors, tolerance: float = 1e-9
) -> None:
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected],
        list(expected.values()),
        rtol=tolerance,
        atol=tolerance,
    )


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a small floating-point tolerance."""

    def sort_key(row: tuple) -> list:
        exact_values = [
            repr(x) for x in row if x is not None and not isinstance(x, float)
        ]
        return [exact_values, [round(x, 7) for x in row if isinstance(x, float)]]

    def values_match(a, b) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10) if both_floats else a == b
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(table: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        table.explain()
    return stdout.getvalue()


def collect_executed_nodes(table: DataFrame) -> list:
    """Execute the DataFrame and return the nodes of its final adaptive physical plan."""
    table.collect()
    nodes = [table._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        children = [node.children().apply(i) for i in range(node.children().size())]
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return nodes


def get_metric_values(nodes: list, node_prefix: str, metric_name: str) -> list[int]:
    matching_nodes = (node for node in nodes if node.nodeName().startswith(node_prefix))
    return [node.metrics().apply(metric_name).value() for node in matching_nodes]
