"""Command-line interface for the factorization job."""

import argparse
import logging
import sys
from collections.abc import Sequence

from stratafit.errors import InvalidArgumentError, StratafitError
from stratafit.jobs.factorize import INPUT_FORMATS, FactorizeJob, factorize
from stratafit.session import session_builder
from stratafit.sinks.dense import OUTPUT_FORMATS
from stratafit.storage.quarantine import Quarantine
from stratafit.training.settings import Settings
from stratafit.validation import require_non_negative

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stratafit",
        description="Factorize a rating matrix V into W and H with V = W·H.",
    )
    add = parser.add_argument
    add("rank", type=int, help="length of a factor vector")
    add("blocks", type=int, help="blocks per axis, and so the tasks that train at once")
    add("iterations", type=int, help="strata to train; BLOCKS of them are one epoch")
    add("beta", type=float, help="decay of the step (TAU0 + n) ** -BETA")
    add("reg", type=float, metavar="lambda", help="weight of the L2 penalty")
    add(
        "input_path",
        help="a file of user,item,rating lines, or a folder of per-item files",
    )
    add("w_path", help="where the user matrix is published")
    add("h_path", help="where the item matrix is published")
    add(
        "--one-file",
        action="store_true",
        help="write each matrix as one file, not as a folder",
    )
    add("--start", nargs=2, metavar=("W", "H"), help="train on from these matrices")
    add(
        "--start-format",
        choices=tuple(OUTPUT_FORMATS),
        help="how to read a start with square H",
    )
    add("--progress-path", help="add the error to this file after every iteration")
    add(
        "--loss",
        choices=("l2", "nzsl"),
        default="l2",
        help="nzsl trains without the penalty",
    )
    add(
        "--track-error",
        action="store_true",
        help="print the error after every iteration",
    )
    add(
        "--split-hot-ids",
        action="store_true",
        help="train very popular ids in several blocks",
    )
    add("--input-format", choices=INPUT_FORMATS, default="auto")
    add("--output-format", choices=tuple(OUTPUT_FORMATS), default="matrices")
    add("--triples-path", help="also publish per-item input as triples here")
    add("--quarantine-path", help="keep rejected lines here")
    add("--strict", action="store_true", help="fail if any line is rejected")
    add("--seed", type=int, default=Settings.seed, help="chooses the random start")
    add("--tau0", type=float, default=Settings.tau0, help="offset of the visit count n")
    add(
        "--step-scale",
        type=float,
        default=Settings.step_scale,
        help="factor on every step",
    )
    add("--max-cells", type=int, help="refuse a larger matrix")
    return parser


def job_from_args(args: argparse.Namespace) -> FactorizeJob:
    """Build a validated job configuration from the parsed arguments."""
    require_non_negative("lambda", args.reg)
    settings = Settings(
        rank=args.rank,
        num_blocks=args.blocks,
        iterations=args.iterations,
        beta=args.beta,
        reg=args.reg if args.loss == "l2" else 0.0,
        tau0=args.tau0,
        step_scale=args.step_scale,
        seed=args.seed,
    )
    return FactorizeJob(
        args.input_path,
        args.w_path,
        args.h_path,
        settings,
        input_format=args.input_format,
        output_format=args.output_format,
        track_error=args.track_error,
        split_hot_ids=args.split_hot_ids,
        triples_path=args.triples_path,
        max_cells=args.max_cells,
        one_file=args.one_file,
        start_paths=args.start and tuple(args.start),
        start_format=args.start_format,
        progress_path=args.progress_path,
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job and return the exit code. Arguments are validated before Spark starts."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        job = job_from_args(args)
    except InvalidArgumentError as error:
        parser.error(str(error))

    spark = session_builder().getOrCreate()
    try:
        factorize(spark, job, Quarantine(args.quarantine_path, args.strict), sys.stdout)
    except StratafitError as error:
        log.error("%s", error)
        return 1
    print(f"W: {job.w_path}\nH: {job.h_path}")
    return 0
