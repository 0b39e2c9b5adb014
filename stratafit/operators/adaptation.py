"""Online SGD updates of user vectors against fixed item vectors.

With ``h`` fixed, the update ``w += 2 * step * (rating - dot(w, h)) * h`` is an affine map of ``w``,
and so is any sequence of such updates. Each user's ratings are therefore split into runs of bounded
length, whose maps are computed independently and then composed. This avoids skew, as no single task
has to replay all the ratings of a very active user.
"""

from pyspark.sql import DataFrame

from stratafit.functions.vectors import (
    build_vector,
    constant_vector,
    dot,
    double_literal,
)
from stratafit.operators.factors import NEUTRAL_VALUE
from stratafit.plans.joins import lookup
from stratafit.plans.numbering import add_group_row_number
from stratafit.plans.summaries import aggregate
from stratafit.validation import require_non_negative, require_positive

RUN_LENGTH = 4096


def adapt_users(
    messages: DataFrame,
    users: DataFrame,
    rank: int,
    beta: float,
    tau0: float,
    run_length: int = RUN_LENGTH,
) -> DataFrame:
    """Return the updated ``(user_id, n_updates, w)`` of every user in ``messages``.

    Args:
        messages: ``(feed_id, user_id, rating, h)``, applied in ``feed_id`` order.
        users: The current ``(user_id, n_updates, w)``; new users start with a neutral vector.
        rank: The length of the vectors.
        beta: The decay exponent. A user's update ``n`` has step size ``(tau0 + n) ** -beta``.
        tau0: The offset of the step size schedule; see ``beta``.
        run_length: The maximum number of messages collected into one row.
    """
    require_non_negative("beta", beta)
    require_positive("tau0", tau0)
    ordered = add_group_row_number(
        messages.select("feed_id", "user_id", "rating", "h"),
        ["user_id"],
        ["feed_id"],
        "place",
    )
    steps = lookup(ordered, users).selectExpr(
        "* EXCEPT (n_updates)", "coalesce(n_updates, 0) + place AS n_updates"
    )
    default_vector = constant_vector(NEUTRAL_VALUE, rank)
    rate_expr = f"2 * pow({double_literal(tau0)} + n_updates - 1, {double_literal(-beta)}) AS pull"
    start_expr = f"IF(place = 1, coalesce(w, {default_vector}), NULL) AS start"
    runs = aggregate(
        steps,
        ["user_id", f"(place - 1) DIV {run_length} AS run"],
        "max(n_updates) AS n_updates",
        f"sort_array(collect_list(struct(place, {rate_expr}, rating, h, {start_expr}))) AS steps",
    )

    def apply_steps(vector: str, rating: str) -> str:
        scaled_error = f"step.pull * ({rating} - {dot('v', 'step.h', rank)})"
        updated = build_vector(rank, lambda f: f"v[{f}] + push * step.h[{f}]")
        step_fn = f"(v, step) -> transform(array({scaled_error}), push -> {updated})[0]"
        return f"aggregate(steps, CAST({vector} AS array<double>), {step_fn})"

    # Only the first run has a known start. Later runs map v to offset + sum(v[j] * columns[j]).
    zeros = constant_vector(0.0, rank)
    indices = f"sequence(0, {rank - 1})"
    basis_vector = build_vector(rank, lambda f: f"double(j = {f})")
    affine_maps = runs.selectExpr(
        "user_id",
        "n_updates",
        f"{apply_steps(f'coalesce(steps[0].start, {zeros})', 'step.rating')} AS offset",
        f"IF(run = 0, NULL, transform({indices}, j -> {apply_steps(basis_vector, '0')})) AS columns",
    )
    mapped = f"""IF(m.columns IS NULL, m.offset, aggregate({indices}, m.offset,
        (total, j) -> zip_with(total, m.columns[j], (t, c) -> t + v[j] * c)))"""
    sorted_maps = "sort_array(collect_list(struct(n_updates, offset, columns)))"
    return aggregate(
        affine_maps,
        ["user_id"],
        "max(n_updates) AS n_updates",
        f"aggregate({sorted_maps}, CAST({zeros} AS array<double>), (v, m) -> {mapped}) AS w",
    )
