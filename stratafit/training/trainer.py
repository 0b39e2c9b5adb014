"""Stratified stochastic gradient descent (Gemulla, Nijkamp, Haas and Sismanis, KDD 2011).

Iteration ``t`` trains stratum ``t mod num_blocks``. Each block processes its ratings sorted by
user, item and rating, and with ``e = rating - w·h`` updates both vectors simultaneously::

    w += 2 * step * (e * h - reg * w / n_user)
    h += 2 * step * (e * w - reg * h / n_item)

Each iteration needs a single shuffle, which co-locates the vectors with their block's stored
ratings. The result does not depend on row order, the number of tasks, or task retries.

With many users and a high rank, moving the user vectors in every iteration is too expensive, so
they are written once per *segment* of a few iterations. Within a segment only the item vectors are
written, and each task recomputes its user vectors by replaying the segment's earlier updates.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, nullcontext
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratafit.errors import DivergenceError, InvalidArgumentError
from stratafit.functions.vectors import all_finite
from stratafit.model import SIDES, Model
from stratafit.operators.ratings import RATING_COLUMNS, get_distinct_ids
from stratafit.plans.lineage import observe_counts, materialize
from stratafit.plans.sizing import ceil_div
from stratafit.plans.summaries import union_all
from stratafit.training.grid import RatingGrid
from stratafit.training.kernel import IterationConfig, train_blocks
from stratafit.training.parking import (
    BucketedModel,
    should_write_bucketed,
    write_bucketed_state,
    to_unbundled_model,
)
from stratafit.training.settings import Settings
from stratafit.training.stream import (
    IS_ITEM,
    IS_USER,
    STREAM_SCHEMA,
    ratings_to_stream,
    stream_to_vectors,
    skip_batch_size_checks,
    vectors_to_stream,
)
from stratafit.training.tracking import state_errors, max_states_per_pass

# Checkpoint interval in iterations, which bounds the recomputation after an executor is lost.
SPAN = 10

# With at least this many blocks, a span covers so few ratings that most vectors are not updated.
SPARSE_GRID_BLOCKS = 10 * SPAN

# Maximum segment length, and the minimum rank and rating count that enable segmented training.
MAX_SEGMENT_ITERATIONS = 4
MIN_LEG_RANK, MIN_LEG_RATINGS = 16, 2_000_000
SORT_COLUMNS = ("user_id", "turn", "item_id", "rating")

# Called with the number of completed iterations and each variant's current error on all ratings.
ProgressCallback = Callable[[int, list[float]], None]


class Trainer:
    """Trains one or more variants of a model on the same grid.

    Variants share every shuffle. They are stored in one *stacked model*, whose vectors concatenate
    those of the variants, each zero-padded to the largest rank. With a single variant, the stacked
    model is the model itself.
    """

    def __init__(self, grid: RatingGrid, *variants: Settings):
        self.grid = grid
        self.variants = variants
        self.rank = max(variant.rank for variant in variants)
        self._schema = StructType.fromDDL(STREAM_SCHEMA)

    @property
    def goes_in_legs(self) -> bool:
        """Whether to train in segments, replaying updates to write user vectors less often."""
        is_large = self.rank >= MIN_LEG_RANK and self.grid.total >= MIN_LEG_RATINGS
        return is_large and self.grid.num_blocks < SPARSE_GRID_BLOCKS

    def train(self, stacked_model: Model, iterations: range) -> Model:
        """Run the given iterations. The vectors must include their rating count column ``n``."""
        with skip_batch_size_checks(stacked_model):
            if self.goes_in_legs and len(iterations) > 2:
                return self._train_in_legs(stacked_model, iterations)
            for span in split_into_spans(iterations):
                stacked_model = settle(self.plan(stacked_model, span))
        return stacked_model

    def train_tracked(
        self,
        stacked_model: Model,
        iterations: range,
        report: ProgressCallback | None = None,
    ) -> tuple[Model, np.ndarray]:
        """Like :meth:`train`, but also return the error on all ratings per iteration and variant.

        As many of a span's states as fit in a task are evaluated in one pass over the ratings, and
        are persisted only until the next iteration completes. If ``report`` is given, each state is
        evaluated in its own pass and reported before the next iteration starts.
        """
        if not iterations:
            return settle(stacked_model), np.empty((0, len(self.variants)))
        state = stacked_model if stacked_model.sizes else settle(stacked_model)
        errors = []
        states_per_pass = 1 if report else min(SPAN, max_states_per_pass(state))
        with ExitStack() as exit_stack:
            for span in split_into_spans(iterations, states_per_pass):
                *earlier_states, state = self.advance(state, span, exit_stack)
                errors += state_errors(self.grid, state, self.rank, earlier_states)
                latest_errors = errors[-len(self.variants) :]
                # A non-finite vector makes the error non-finite; settle() then raises DivergenceError.
                if span[-1] == iterations[-1] or not np.isfinite(latest_errors).all():
                    stacked_model = settle(to_unbundled_model(state))
                if report:
                    report(span.stop, latest_errors)
        return stacked_model, np.reshape(errors, (-1, len(self.variants)))

    def advance(
        self, state: Model | BucketedModel, span: range, exit_stack: ExitStack
    ) -> list[BucketedModel | DataFrame | Model]:
        """Run a span on a stacked model with known sizes and return the state after each iteration.

        States are written bucketed and kept until ``exit_stack`` closes. States already registered
        on ``exit_stack`` are deleted as soon as the first new one is written. Small states are
        checkpointed instead: the last as a model, and the others as stream DataFrames.
        """
        states = []
        if not should_write_bucketed(state):
            rows = vectors_to_stream(self._vectors(state), self.grid, span.start)
            with skip_batch_size_checks(state):
                for iteration in span[:-1]:
                    states.append(rows := materialize(self._step(rows, iteration)))
                final_model = Model(
                    stream_to_vectors(self._step(rows, span[-1], False)), state.rank
                )
                return [*states, settle(final_model, must_be_finite=False)]
        for iteration in span:
            rows = state
            if isinstance(state, Model):
                rows = vectors_to_stream(self._vectors(state), self.grid, iteration)
            with nullcontext() if states else exit_stack.pop_all():
                state = exit_stack.enter_context(
                    write_bucketed_state(self._step(rows, iteration), self.grid, state)
                )
            states.append(state)
        return states

    def last_state(
        self, stacked_model: Model, iterations: range, exit_stack: ExitStack
    ) -> Model | BucketedModel:
        """Like :meth:`advance`, but return only the final state, storing at most two at a time."""
        if should_write_bucketed(stacked_model):
            for span in filter(None, split_into_spans(iterations, 1)):
                (stacked_model,) = self.advance(stacked_model, span, exit_stack)
            return stacked_model
        with skip_batch_size_checks(stacked_model):
            for span in split_into_spans(iterations):
                stacked_model = settle(
                    self.plan(stacked_model, span), must_be_finite=False
                )
        return stacked_model

    def leap(
        self, state: BucketedModel, iterations: range, exit_stack: ExitStack
    ) -> BucketedModel:
        """Train in segments and return the final state.

        The state after each segment is written bucketed and replaces those on ``exit_stack``.
        """
        for segment in split_into_segments(iterations):
            with exit_stack.pop_all() as cleanup:
                state = exit_stack.enter_context(
                    write_bucketed_state(
                        self._leg(state, segment, cleanup), self.grid, state
                    )
                )
        return state

    def plan(self, stacked_model: Model, span: range) -> Model:
        """Return the lazily evaluated model after the iterations in ``span``."""
        vectors = self._vectors(stacked_model)
        unchanged_dfs = []
        if not span:
            return stacked_model
        if self.grid.num_blocks >= SPARSE_GRID_BLOCKS and len(span) > 1:
            active_ids = get_distinct_ids(self.grid.visited_in(span))
            unchanged_dfs = [vectors.join(active_ids, ["side", "id"], "left_anti")]
            vectors = vectors.join(active_ids, ["side", "id"], "left_semi")
        return Model(
            union_all([self._iterate(vectors, span), *unchanged_dfs]),
            stacked_model.rank,
        )

    def _vectors(self, stacked_model: Model) -> DataFrame:
        if stacked_model.rank != self.rank * len(self.variants):
            raise InvalidArgumentError(
                f"vectors of length {stacked_model.rank} do not fit rank {self.rank}"
            )
        return stacked_model.vectors.select("side", "id", "n", "features")

    def _iterate(self, vectors: DataFrame, span: range) -> DataFrame:
        rows = vectors_to_stream(vectors, self.grid, span.start)
        for iteration in span:
            rows = self._step(rows, iteration, iteration != span[-1])
        return stream_to_vectors(rows)

    def _train_in_legs(self, stacked_model: Model, iterations: range) -> Model:
        first_iteration, (*_, last_segment) = iterations.start, split_into_segments(
            iterations[1:]
        )
        rows = self._step(
            vectors_to_stream(self._vectors(stacked_model), self.grid, first_iteration),
            first_iteration,
        )
        with ExitStack() as exit_stack:
            state = exit_stack.enter_context(
                write_bucketed_state(rows, self.grid, stacked_model)
            )
            state = self.leap(
                state, range(first_iteration + 1, last_segment.start), exit_stack
            )
            rows = self._leg(state, last_segment, exit_stack, in_bundles=False)
            return settle(Model(stream_to_vectors(rows), stacked_model.rank))

    def _leg(
        self,
        state: BucketedModel,
        segment: range,
        exit_stack: ExitStack,
        in_bundles: bool = True,
    ) -> DataFrame:
        """Return the lazily evaluated stream after a segment.

        Intermediate item vectors are written bucketed and kept until ``exit_stack`` closes.
        """
        rows = self._step(
            state,
            segment.start,
            in_bundles or len(segment) > 1,
            keeps_users=len(segment) == 1,
        )
        rating_streams = (
            ratings_to_stream(self.grid.visited_in([iteration]))
            for iteration in segment
        )
        colocated_df = state.vectors.union(next(rating_streams)).withColumn(
            "turn", F.lit(0)
        )
        for turn, ratings in enumerate(rating_streams, start=1):
            turn_col, is_last = F.lit(turn), turn + 1 == len(segment)
            # Write the turn column too: adding it on read would make Spark shuffle the whole union.
            item_state = exit_stack.enter_context(
                write_bucketed_state(
                    rows.withColumn("turn", turn_col), self.grid, state
                )
            )
            colocated_df = colocated_df.union(ratings.withColumn("turn", turn_col))
            configs = [
                self._rule(t, in_bundles or not is_last) for t in segment[: turn + 1]
            ]
            kernel = partial(train_blocks, configs, keeps_users=is_last)
            rows = self.grid.lanes.meet(
                colocated_df, item_state.vectors, SORT_COLUMNS, kernel, self._schema
            )
            colocated_df = colocated_df.union(item_state.vectors)
        return rows

    def _step(
        self,
        rows: DataFrame | BucketedModel,
        iteration: int,
        in_bundles: bool = True,
        keeps_users: bool = True,
    ) -> DataFrame:
        colocated_df = ratings_to_stream(self.grid.visited_in([iteration]))
        if isinstance(rows, BucketedModel):
            colocated_df = colocated_df.union(rows.vectors.filter(IS_USER))
            rows = rows.vectors.filter(IS_ITEM)
        kernel = partial(
            train_blocks, [self._rule(iteration, in_bundles)], keeps_users=keeps_users
        )
        return self.grid.lanes.meet(
            colocated_df, rows, RATING_COLUMNS, kernel, self._schema
        )

    def _rule(self, iteration: int, in_bundles: bool) -> IterationConfig:
        hyperparams = {
            name: np.array([float(getattr(variant, name)) for variant in self.variants])
            for name in ("beta", "reg", "tau0", "step_scale")
        }
        return IterationConfig(
            rank=self.rank,
            num_blocks=self.grid.num_blocks,
            lanes=np.array(self.grid.lanes.keys),
            stratum=iteration % self.grid.num_blocks,
            visits_before=self.grid.visits_before(iteration),
            in_bundles=in_bundles,
            **hyperparams,
        )


def split_into_spans(iterations: range, length: int = SPAN) -> Iterator[range]:
    """Split the iterations into spans of at most ``length``. Empty input yields one empty span."""
    return (
        iterations[start : start + length]
        for start in range(0, len(iterations) or 1, length)
    )


def split_into_segments(iterations: range) -> list[range]:
    """Split the iterations into the fewest segments possible, minimizing the longest segment."""
    num_segments = ceil_div(len(iterations), MAX_SEGMENT_ITERATIONS)
    return (
        list(split_into_spans(iterations, ceil_div(len(iterations), num_segments)))
        if num_segments
        else []
    )


def settle(model: Model, must_be_finite: bool = True) -> Model:
    """Materialize a model and count its vectors. By default, raise if any value is not finite."""
    side_predicates = {side: f"side = '{side}'" for side in SIDES}
    vectors, observation = observe_counts(
        model.vectors, broken=f"NOT {all_finite('features')}", **side_predicates
    )
    vectors = materialize(vectors)
    counts = observation.get
    if must_be_finite and counts["broken"]:
        raise DivergenceError(counts["broken"])
    return Model(vectors, model.rank, {side: counts[side] for side in SIDES})


def unstack(stacked_model: Model, offset: int, rank: int) -> Model:
    """Extract a model by slicing ``rank`` elements from each vector, starting at ``offset``."""
    features = F.expr(f"slice(features, {offset + 1}, {rank})")
    return Model(
        stacked_model.vectors.withColumn("features", features),
        rank,
        stacked_model.sizes,
    )
