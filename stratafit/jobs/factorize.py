"""End-to-end factorization job: read rating files and write the factor matrices W and H."""

from dataclasses import dataclass, field
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession

from stratafit.errors import InvalidArgumentError
from stratafit.jobs.files import read_warm_start_model
from stratafit.jobs.progress import ProgressReporter
from stratafit.model import SIDES, Model
from stratafit.operators.factors import require_dense_size
from stratafit.operators.ratings import RATING_COLUMNS
from stratafit.sinks.dense import OUTPUT_FORMATS, default_max_cells, write_matrices
from stratafit.sinks.triples import write_item_lines
from stratafit.sources.item_files import scan_item_folder
from stratafit.sources.text import filter_accepted_lines, reject_non_positive_ids
from stratafit.sources.triples import scan_triples
from stratafit.storage.filesystem import HadoopPath
from stratafit.storage.quarantine import Quarantine
from stratafit.storage.releases import require_replaceable
from stratafit.storage.versions import resolve_input
from stratafit.training.fitting import fit, fit_with_history
from stratafit.training.replicas import fit_with_replicas
from stratafit.training.settings import Settings
from stratafit.validation import require_choice, require_int

INPUT_FORMATS = ("auto", "triples", "items")


@dataclass(frozen=True)
class FactorizeJob:
    """Input, training and output configuration for a factorization job.

    Attributes:
        input_path: A file of ``user,item,rating`` lines, or a directory.
        w_path: Output path for the user matrix.
        h_path: Output path for the item matrix.
        settings: The training parameters.
        input_format: ``triples`` or ``items``; ``auto`` reads a directory as per-item files.
        output_format: ``matrices`` for W and transposed H at full precision, or ``fixed`` for one
            line per id with five decimals in both matrices.
        track_error: Whether to compute the error on all ratings after every iteration.
        split_hot_ids: Whether to replicate hot ids across several blocks during training.
        triples_path: Output path for per-item input converted to triples, for later runs.
        max_cells: Maximum number of cells per matrix; the default depends on ``one_file``.
        one_file: Whether to write each matrix as a single file instead of a directory of parts.
        start_paths: Paths of the W and H to warm-start from, instead of initializing randomly.
            They may be the output paths, and H may be in either orientation.
        start_format: Format of the warm-start matrices, if it differs from ``output_format``. Only
            relevant if H is square; otherwise the orientation is inferred from its shape.
        progress_path: A file to which each iteration's error is appended as soon as it is computed.
    """

    input_path: str
    w_path: str
    h_path: str
    settings: Settings = field(default_factory=Settings)
    input_format: str = "auto"
    output_format: str = "matrices"
    track_error: bool = False
    split_hot_ids: bool = False
    triples_path: str | None = None
    max_cells: int | None = None
    one_file: bool = False
    start_paths: tuple[str, str] | None = None
    start_format: str | None = None
    progress_path: str | None = None

    def __post_init__(self) -> None:
        require_choice("input_format", self.input_format, INPUT_FORMATS)
        require_choice("output_format", self.output_format, OUTPUT_FORMATS)
        require_choice(
            "start_format", self.start_format or self.output_format, OUTPUT_FORMATS
        )
        if self.max_cells is not None:
            require_int("max_cells", self.max_cells, low=1)
        if self.start_paths is not None and len(self.start_paths) != len(SIDES):
            raise InvalidArgumentError(
                "start_paths must be the path of W and the path of H"
            )
        if self.is_tracked and self.split_hot_ids:
            raise InvalidArgumentError(
                "replicas agree only after whole epochs and cannot be tracked"
            )
        if not (self.input_path and self.w_path and self.h_path):
            raise InvalidArgumentError(
                "the input path and both output paths must be given"
            )

    @property
    def is_tracked(self) -> bool:
        return self.track_error or bool(self.progress_path)

    def output_path(self, side: str) -> str:
        return self.w_path if side == "user" else self.h_path


@dataclass(frozen=True)
class FactorizationResult:
    """The trained model and, if the error was tracked, its ``(iteration, n_ratings, mse)`` history."""

    model: Model
    history: DataFrame | None


def factorize(
    spark: SparkSession,
    job: FactorizeJob,
    quarantine: Quarantine | None = None,
    screen: TextIO | None = None,
) -> FactorizationResult:
    """Run the job, quarantining lines that are malformed or have an id below 1.

    If error tracking is enabled, the error is printed to ``screen`` after each iteration.
    """
    quarantine = quarantine or Quarantine()
    progress = ProgressReporter(spark, job.progress_path, screen)
    _validate_paths(spark, job)
    ratings = _read_ratings(spark, job, quarantine)
    initial_model = _start(spark, job, quarantine)
    if job.is_tracked:
        progress.begin()
        callback = progress if job.progress_path or screen else None
        model, history = fit_with_history(
            ratings, job.settings, initial_model, callback
        )
    else:
        fit_fn = fit_with_replicas if job.split_hot_ids else fit
        model = fit_fn(ratings, job.settings, initial_model)
        history = None
    ranks = dict.fromkeys(SIDES, model.rank)
    paths = (job.w_path, job.h_path)
    write_matrices(
        model.vectors, ranks, *paths, job.output_format, job.max_cells, job.one_file
    )
    return FactorizationResult(model, history)


def _validate_paths(spark: SparkSession, job: FactorizeJob) -> None:
    def to_uris(*paths: str | None) -> list[str]:
        return [HadoopPath(spark, path).uri() for path in paths if path]

    resolve_input(spark, job.input_path)
    start_paths = job.start_paths or ()
    other_uris = to_uris(job.input_path, job.triples_path, job.progress_path)
    for paths in (
        other_uris + to_uris(job.w_path, job.h_path),
        other_uris + to_uris(*start_paths),
    ):
        if len(set(paths)) < len(paths):
            raise InvalidArgumentError(
                "each input and each output needs a path of its own"
            )
    # This also completes any interrupted release, which may include the warm-start matrices.
    for side in SIDES:
        require_replaceable(spark, job.output_path(side), job.one_file)
    if job.triples_path:
        require_replaceable(spark, job.triples_path)
    for path in start_paths:
        resolve_input(spark, path)


def _start(
    spark: SparkSession, job: FactorizeJob, quarantine: Quarantine
) -> Model | None:
    if not job.start_paths:
        return None
    is_transposed = (job.start_format or job.output_format) == "matrices"
    return read_warm_start_model(
        spark, *job.start_paths, job.settings.rank, is_transposed, quarantine
    )


def _read_ratings(
    spark: SparkSession, job: FactorizeJob, quarantine: Quarantine
) -> DataFrame:
    """Read the accepted ratings, failing before training if an output matrix would be too large."""
    is_per_item = job.input_format == "items" or (
        job.input_format == "auto" and HadoopPath(spark, job.input_path).is_folder()
    )
    if job.triples_path and not is_per_item:
        raise InvalidArgumentError(
            "only per-item input can be consolidated into triples"
        )
    scan = scan_item_folder if is_per_item else scan_triples
    accepted = filter_accepted_lines(
        reject_non_positive_ids(scan(spark, job.input_path)), quarantine
    )
    if job.triples_path:
        write_item_lines(accepted, job.triples_path)
    max_ids = accepted.selectExpr(
        *(f"coalesce(max({side}_id), 0)" for side in SIDES)
    ).first()
    max_cells = job.max_cells or default_max_cells(job.one_file)
    for side, max_id in zip(SIDES, max_ids):
        require_dense_size(side, max_id, job.settings.rank, max_cells)
    return accepted.select(*RATING_COLUMNS)
