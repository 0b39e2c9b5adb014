"""End-to-end tests for the batch jobs and CLI, from input files to published output."""

from datetime import date, datetime, timezone

import numpy as np
import pytest

from stratafit import cli
from stratafit.errors import (
    EmptyInputError,
    InvalidArgumentError,
    MatrixTooLargeError,
    MissingInputError,
    StateMismatchError,
)
from stratafit.jobs.factorize import FactorizeJob, factorize
from stratafit.jobs.files import evaluate_saved_matrices, read_saved_model
from stratafit.jobs.refresh import refresh_model
from stratafit.plans.summaries import create_local_dataframe
from stratafit.sinks.dense import OUTPUT_FORMATS
from stratafit.sources.tables import SCHEMAS
from stratafit.storage.versions import read_table, resolve_input
from stratafit.training.settings import Settings
from tests import brute_force as slow
from tests.support import (
    assert_same_vectors,
    make_model,
    read_published_text,
    make_ratings_df,
    collect_vectors,
)

ARGUMENTS = ["2", "2", "2", "0.8", "0.1"]


@pytest.fixture
def items(tmp_path):
    folder = tmp_path / "items"
    folder.mkdir()
    (folder / "a.txt").write_text("1:\n1,5,2005-01-03\n2,4,2005-01-09\n")
    (folder / "b.txt").write_text(
        "2:\n1,3,2005-02-11\n4,2,2005-02-14\n0,1,2005-02-15\n"
    )
    (folder / "c.txt").write_text("4:\n2,1,2005-03-20\n4,5,2005-03-27\n")
    return folder


def run(input_path, output_dir, *options):
    return cli.main(
        [
            *ARGUMENTS,
            *map(str, (input_path, output_dir / "w", output_dir / "h", *options)),
        ]
    )


def read_published_matrix(path):
    return np.loadtxt(read_published_text(path).splitlines(), delimiter=",")


def test_both_input_formats_produce_identical_matrices(spark, items, tmp_path, capsys):
    triples_path = tmp_path / "triples"
    assert run(items, tmp_path, "--triples-path", triples_path) == 0
    w = read_published_matrix(tmp_path / "w")
    h = read_published_matrix(tmp_path / "h")
    assert w.shape == (4, 2) and h.shape == (2, 4)
    assert w.any(axis=1).tolist() == h.any(axis=0).tolist() == [True, True, False, True]

    first_run_id = resolve_input(spark, tmp_path / "w").notes["run"]
    assert (
        run(triples_path, tmp_path, "--input-format", "triples", "--track-error") == 0
    )
    assert resolve_input(spark, tmp_path / "w").notes["run"] != first_run_id
    assert (read_published_matrix(tmp_path / "w") == w).all() and (
        read_published_matrix(tmp_path / "h") == h
    ).all()
    errors_df = evaluate_saved_matrices(
        spark, triples_path, tmp_path / "w", tmp_path / "h", True
    )
    assert f"iteration 2: mse {errors_df.first().mse:.6f}" in capsys.readouterr().out


def test_cli_options_are_passed_to_job():
    options = [
        "--loss",
        "nzsl",
        "--output-format",
        "fixed",
        "--split-hot-ids",
        "--seed",
        "5",
    ]
    job = cli.job_from_args(
        cli.build_parser().parse_args([*ARGUMENTS, "in", "w", "h", *options])
    )
    settings = Settings(2, 2, 2, beta=0.8, reg=0, seed=5)
    assert job == FactorizeJob(
        "in", "w", "h", settings, output_format="fixed", split_hot_ids=True
    )


def test_cli_reports_failures(spark, items, tmp_path, capsys, caplog):
    with pytest.raises(SystemExit):
        cli.main(["0", *ARGUMENTS[1:], "in", "w", "h"])
    assert "rank must be at least 1" in capsys.readouterr().err
    assert run(items, tmp_path, "--strict") == 1
    assert "low_id" in caplog.text and not (tmp_path / "w").exists()


@pytest.mark.parametrize(
    ("text", "h_name", "error"),
    [
        (None, "h", MissingInputError),
        ("1,1,1", "x/../w", InvalidArgumentError),
        ("user,item,rating", "h", EmptyInputError),
        ("1,99999999999,1", "h", MatrixTooLargeError),
    ],
)
def test_invalid_job_writes_no_output(spark, tmp_path, text, h_name, error):
    if text:
        (tmp_path / "in").write_text(text)
    with pytest.raises(error):
        factorize(
            spark, FactorizeJob(*(f"{tmp_path}/{name}" for name in ("in", "w", h_name)))
        )
    assert not (tmp_path / "w").exists()


def test_matrices_from_different_runs_are_never_mixed(
    spark, items, tmp_path, monkeypatch
):
    def make_job(h_name):
        return FactorizeJob(
            items, tmp_path / "w", tmp_path / h_name, Settings(2, iterations=0)
        )

    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    factorize(spark, make_job("old_h"))
    factorize(spark, make_job("h"))
    with pytest.raises(StateMismatchError, match="different runs"):
        read_saved_model(spark, tmp_path / "w", tmp_path / "old_h")
    versions_before = [resolve_input(spark, tmp_path / name) for name in "wh"]
    monkeypatch.setitem(OUTPUT_FORMATS["matrices"], "item", raise_interrupted)
    with pytest.raises(InterruptedError):
        factorize(spark, make_job("h"))
    assert [resolve_input(spark, tmp_path / name) for name in "wh"] == versions_before


def test_refresh_applies_each_message_exactly_once(spark, tmp_path):
    settings = Settings(8, num_blocks=1, iterations=1)
    history_df = make_ratings_df(spark, [])
    state = {("user", 1): np.ones(8), ("item", 9): np.ones(8)}
    saved_model = make_model(spark, state)
    ratings = [(1, 1, 5.0), (2, 1, 1.0)]
    messages = [(feed_id, *rating, None) for feed_id, rating in enumerate(ratings)]
    for num_delivered, new_ratings in (
        (0, []),
        (1, ratings[:1]),
        (1, []),
        (2, ratings[1:]),
    ):
        feed_df = create_local_dataframe(
            spark, messages[:num_delivered], SCHEMAS["rating_feed"]
        )
        model = refresh_model(feed_df, history_df, saved_model, tmp_path, settings)
        state = slow.train(new_ratings, slow.warm_start(new_ratings, state), settings)
        assert_same_vectors(collect_vectors(model), state)
