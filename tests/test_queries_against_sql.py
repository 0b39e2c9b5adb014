"""Tests that every query with reference SQL matches the result of running that SQL in DuckDB."""

import importlib
import pkgutil
import shutil

import pytest

import stratafit.queries
from stratafit.queries import exports, recommendations, training
from tests.support import assert_same_rows, connect_duckdb, collect_rows

DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "string": "VARCHAR",
}

JOIN_HEAVY_QUERIES = """
    predict reconstruct reconstruction_error full_matrix_error error_by_support compare_models
    sgd_step_l2 loss_gradient rank_request_candidates explain_recommendations read_ratings_csv
""".split()


def discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(
        stratafit.queries.__path__, "stratafit.queries."
    ):
        members = vars(importlib.import_module(module_info.name))
        for name, query in members.items():
            if callable(query) and (sql := members.get(f"{name.upper()}_SQL")):
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(spark, request, query, sql, folder):
    data_dir = request.getfixturevalue(folder)
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    result_df = query(spark, data_dir)
    assert result_df.columns == expected.columns
    assert [DUCKDB_TYPES[dtype] for _, dtype in result_df.dtypes] == list(
        map(str, expected.types)
    )
    assert_same_rows(collect_rows(result_df), expected.fetchall())


@pytest.mark.parametrize(
    ("query", "sql"),
    [q for q in discover_queries_with_sql() if q.id in JOIN_HEAVY_QUERIES],
)
def test_query_matches_reference_sql_without_broadcasts(
    spark, data_dir, nothing_is_small, query, sql
):
    assert_same_rows(
        collect_rows(query(spark, data_dir)),
        connect_duckdb(data_dir).execute(sql).fetchall(),
    )


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (exports.write_user_matrix, ["user_factors"]),
        (exports.write_item_matrix, ["item_factors"]),
        (recommendations.similar_items, ["item_factors"]),
        (recommendations.approx_similar_users, ["user_factors"]),
        (recommendations.segment_users, ["user_factors"]),
        (training.fit_alternating, ["ratings", "item_factors"]),
    ],
)
def test_query_reads_only_required_factor_table(
    spark, awkward_dir, tmp_path, query, tables
):
    for table in tables:
        shutil.copy(f"{awkward_dir}/{table}.parquet", tmp_path)
    assert collect_rows(query(spark, str(tmp_path)))
