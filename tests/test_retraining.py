"""Tests for warm-starting from exported matrices, single-file I/O, and replaying refreshes."""

import re
from dataclasses import replace
from datetime import date, datetime, timezone
from math import inf
from unittest.mock import Mock

import numpy as np
import pytest

from stratafit import cli
from stratafit.errors import (
    DivergenceError,
    InvalidArgumentError,
    MatrixTooLargeError,
    MissingInputError,
    RejectedInputError,
)
from stratafit.jobs.factorize import FactorizeJob, factorize
from stratafit.jobs.files import read_warm_start_model
from stratafit.queries import factorization, imports
from stratafit.queries.training import WARM_START_SETTINGS
from stratafit.storage.quarantine import Quarantine
from stratafit.training.settings import Settings
from tests import brute_force as slow
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    collect_vectors,
)

RATINGS = [(1, 1, 5.0), (2, 1, 4.0), (1, 3, 3.0), (4, 3, 2.0), (4, 1, 1.0)]
SMALL_SETTINGS = Settings(rank=2, num_blocks=2, iterations=2, beta=0.8, reg=0.1)
MONTHS = [date(2025, 2, 1), date(2025, 3, 1)]


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in.csv").write_text(
        "".join(f"{u},{i},{rating}\n" for u, i, rating in RATINGS)
    )
    (tmp_path / "w.csv").write_text("1,0.5\n0,0\n0.25,2\n")
    (tmp_path / "h.csv").write_text("0.5,1\n2,2\n1,nan\n")
    return tmp_path


def make_job(folder, **options) -> FactorizeJob:
    input_path, *matrix_paths = (
        str(folder / name) for name in ("in.csv", "w.csv", "h.csv")
    )
    return replace(
        FactorizeJob(input_path, *matrix_paths, SMALL_SETTINGS, one_file=True),
        **options,
    )


def as_matrix(vectors, side: str) -> np.ndarray:
    by_id = slow.filter_by_side(vectors, side)
    return np.array(
        [by_id.get(id_, 0 * by_id[max(by_id)]) for id_ in range(1, max(by_id) + 1)]
    )


def test_each_run_warm_starts_from_previous_output(spark, folder, capsys):
    source, w, h, progress = (
        str(folder / f"{name}.csv") for name in ("in", "w", "h", "errors")
    )
    options = ["--one-file", "--start", w, h, "--progress-path", progress]
    initial = {("user", 1): [1, 0.5], ("user", 3): [0.25, 2]}
    initial |= {("item", 1): [0.5, 1], ("item", 2): [2, 2]}
    state = {
        key: np.array(initial.get(key, [0.5, 0.5]))
        for key in [*initial, *slow.counts(RATINGS)]
    }
    for _ in range(2):
        assert cli.main(["2", "2", "2", "0.8", "0.1", source, w, h, *options]) == 0
        *_, state = states = list(slow.states(RATINGS, state, SMALL_SETTINGS))
        errors = [slow.mse(RATINGS, vectors) for vectors in states]
        assert np.loadtxt(w, delimiter=",") == pytest.approx(as_matrix(state, "user"))
        assert np.loadtxt(h, delimiter=",") == pytest.approx(as_matrix(state, "item").T)
        assert np.loadtxt(progress) == pytest.approx(errors)
        assert f"iteration 1: mse {errors[0]:.6f}" in capsys.readouterr().out


def test_progress_is_readable_before_matrices_are_overwritten(spark, folder):
    def record_line_counts(text: str) -> None:
        if text.strip():
            line_counts.append(
                [
                    (folder / name).read_text().count("\n")
                    for name in ("errors", "w.csv")
                ]
            )

    line_counts = []
    (folder / "errors").write_text("of an earlier run\n" * 5)
    factorize(
        spark,
        make_job(folder, progress_path=folder / "errors"),
        screen=Mock(write=record_line_counts),
    )
    assert (
        line_counts == [[1, 3], [2, 3]]
        and (folder / "w.csv").read_text().count("\n") == 4
    )


@pytest.mark.parametrize(("is_transposed", "first"), [(True, [1, 3]), (False, [1, 2])])
def test_transpose_flag_sets_orientation_of_square_h(
    spark, folder, is_transposed, first
):
    (folder / "h.csv").write_text("1,2\n3,4\n")
    model = read_warm_start_model(
        spark, folder / "w.csv", folder / "h.csv", 2, is_transposed
    )
    assert collect_vectors(model)["item", 1].tolist() == first


def test_warm_start_rank_mismatch_is_rejected(spark, folder):
    with pytest.raises(RejectedInputError, match="2 user misfit vectors"):
        read_warm_start_model(
            spark,
            folder / "w.csv",
            folder / "w.csv",
            3,
            quarantine=Quarantine(strict=True),
        )


@pytest.mark.parametrize(
    ("options", "error"),
    [
        (lambda folder: {"max_cells": 7}, MatrixTooLargeError),
        (
            lambda folder: {"settings": replace(SMALL_SETTINGS, step_scale=1e200)},
            DivergenceError,
        ),
        (
            lambda folder: {"start_paths": (folder / "w.csv", folder / "absent")},
            MissingInputError,
        ),
        (lambda folder: {"progress_path": folder / "in.csv"}, InvalidArgumentError),
        (lambda folder: {"progress_path": folder}, InvalidArgumentError),
        (lambda folder: {"one_file": False}, InvalidArgumentError),
    ],
)
def test_failed_job_leaves_files_unchanged(spark, folder, options, error):
    before = {path: path.read_text() for path in folder.glob("*.csv")}
    with pytest.raises(error):
        factorize(spark, make_job(folder, **options(folder)))
    assert {path: path.read_text() for path in folder.glob("*.csv")} == before


def test_retrain_matrix_files(spark, any_dir, tmp_path):
    execute = connect_duckdb(any_dir).execute
    ratings = [
        row
        for row in execute(imports.READ_RATINGS_CSV_SQL).fetchall()
        if min(row[:2]) >= 1
    ]
    saved = execute(
        f"""SELECT IF(file_name = 'w.csv', 'user', 'item'), id, list(value ORDER BY factor)
        FROM ({imports.IMPORT_SAVED_MATRICES_SQL}) WHERE file_name LIKE '_.csv' GROUP BY ALL"""
    )
    initial = {key: np.full(4, 0.5) for key in slow.counts(ratings)}
    initial |= {(side, id_): np.array(vector) for side, id_, vector in saved.fetchall()}
    states = list(slow.states(ratings, initial, WARM_START_SETTINGS))
    expected_files = {
        "W": as_matrix(states[-1], "user"),
        "H": as_matrix(states[-1], "item").T,
        "progress": np.array([[slow.mse(ratings, state)] for state in states]),
    }
    expected = [
        (name, line + 1, column + 1, float(value))
        for name, matrix in expected_files.items()
        for (line, column), value in np.ndenumerate(matrix)
    ]
    result = factorization.retrain_matrix_files(spark, any_dir, tmp_path)
    assert result.columns == ["file", "line_no", "col_no", "value"]
    assert [dtype for _, dtype in result.dtypes] == [
        "string",
        "bigint",
        "bigint",
        "double",
    ]
    assert_same_rows(collect_rows(result), expected)
    for name in expected_files:
        assert re.fullmatch(
            r"(-?\d\.\d{18}e[+-]\d+[,\n])+", (tmp_path / name).read_text()
        )


def reference_replay(data_dir: str, boundaries: list[datetime]) -> list[tuple]:
    sql = "SELECT user_id, item_id, rating, epoch(rated_at) FROM messages WHERE rated_at NOTNULL"
    messages = slow.select(data_dir, sql)
    history = slow.history(data_dir)
    bounds = [-inf, *(boundary.timestamp() for boundary in boundaries), inf]
    periods = [
        [m[:3] for m in messages if a <= m[3] < b] for a, b in zip(bounds, bounds[1:])
    ]

    def evaluate(ratings, known_vectors, model):
        matched = [
            row
            for row in ratings
            if {("user", row[0]), ("item", row[1])} <= known_vectors.keys()
        ]
        return len(matched), slow.mse(matched, model) if matched else None

    rows, model = [], (saved := slow.load_saved_vectors(data_dir))
    for refresh, new_ratings in enumerate(periods):
        for period, holdout in enumerate(periods[refresh:], start=refresh + 1):
            metrics, (_, common_mse) = evaluate(holdout, model, model), evaluate(
                holdout, saved, model
            )
            rows.append((refresh, period, len(holdout), *metrics, common_mse))
        history += new_ratings
        initial = slow.warm_start(new_ratings, model)
        model = slow.train(
            new_ratings, initial, WARM_START_SETTINGS, n=slow.counts(history)
        )
    return rows
