"""Training with a custom assignment of ids to blocks, for example to reduce data skew."""

from pyspark.sql import DataFrame

from stratafit.functions.grid import block_expr
from stratafit.model import SIDES, Model
from stratafit.operators.balancing import balance_blocks
from stratafit.operators.ratings import RATING_COLUMNS, filter_valid_ratings
from stratafit.plans.joins import lookup
from stratafit.plans.lineage import materialize
from stratafit.training.fitting import initialize_model
from stratafit.training.grid import lay_out
from stratafit.training.settings import Settings
from stratafit.training.trainer import Trainer


def fit_with_block_assignment(
    ratings: DataFrame,
    settings: Settings,
    assignment: DataFrame | None = None,
    saved_model: Model | None = None,
) -> Model:
    """Train like :func:`stratafit.training.fitting.fit`, using a ``(side, id, block)`` assignment.

    The assignment defaults to :func:`stratafit.operators.balancing.balance_blocks`. Unlisted ids
    fall back to ``id % num_blocks``. During training, ids are encoded as
    ``id * num_blocks + block``, which preserves the update order within a block and must fit in
    64 bits.
    """
    num_blocks = settings.num_blocks
    ratings = filter_valid_ratings(ratings).select(*RATING_COLUMNS)
    assignment = (
        balance_blocks(ratings, num_blocks) if assignment is None else assignment
    )
    assignment = materialize(assignment.select("side", "id", "block"))

    def encode_id(id_col: str, block_col: str) -> str:
        assigned_block = block_expr(f"coalesce({block_col}, {id_col})", num_blocks)
        return f"bigint({id_col}) * {num_blocks} + {assigned_block} AS {id_col}"

    side_assignments = (
        assignment.filter(f"side = '{side}'").selectExpr(
            f"id {side}_id", f"block {side}_block"
        )
        for side in SIDES
    )
    encoded_ratings = lookup(ratings, *side_assignments).selectExpr(
        *(encode_id(f"{side}_id", f"{side}_block") for side in SIDES), "rating"
    )
    initial_model = initialize_model(ratings, settings, saved_model)
    vectors = initial_model.vectors.join(assignment, ["side", "id"], "left")
    initial_model = Model(
        vectors.selectExpr("side", encode_id("id", "block"), "n", "features"),
        initial_model.rank,
    )
    with lay_out(encoded_ratings, num_blocks) as grid:
        model = Trainer(grid, settings).train(initial_model, range(settings.iterations))
    decoded_id = f"(id - {block_expr('id', num_blocks)}) DIV {num_blocks} AS id"
    return Model(
        model.vectors.selectExpr("side", decoded_id, "n", "features"),
        model.rank,
        model.sizes,
    )
