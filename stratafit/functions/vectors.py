"""SQL expressions over ``array<double>`` vectors.

Short vectors are unrolled into plain arithmetic, which Spark compiles. Longer ones use its
interpreted higher-order functions: unrolling them would push the generated method past the JVM's
8,000-byte JIT compilation limit and run about thirty times slower.
"""

from collections.abc import Callable

MAX_UNROLLED_ELEMENTS = 10
MAX_UNROLLED_TERMS = 20

# Placeholder for null vectors passed to Python. Spark's Arrow writer takes quadratic time on
# consecutive null arrays.
EMPTY_VECTOR = "CAST(array() AS array<double>)"

ElementExpr = Callable[[int | str], str]


def is_finite(number: str) -> str:
    """Return a SQL predicate for finite numbers that can be pushed down to Parquet scans."""
    return f"({number} > double('-inf') AND {number} < double('inf'))"


def all_finite(vector: str) -> str:
    """Return SQL testing that a vector is non-empty with no null, NaN or infinity; never null."""
    # array_contains returns null when there is no match and the array contains a null element.
    return (
        f"((NOT array_contains({vector}, double('nan'))"
        f" AND array_min({vector}) > double('-inf')"
        f" AND array_max({vector}) < double('inf')) IS TRUE)"
    )


def is_valid_vector(vector: str, rank: int) -> str:
    """Return SQL testing that a vector has exactly ``rank`` elements, all finite; never null."""
    return f"({all_finite(vector)} AND size({vector}) = {rank})"


def max_abs(vector: str) -> str:
    """Return SQL for the maximum absolute value of a vector's elements."""
    return f"greatest(array_max({vector}), -array_min({vector}))"


def build_vector(rank: int, element: ElementExpr) -> str:
    """Return SQL for the vector whose element ``f`` is ``element(f)``."""
    if rank <= MAX_UNROLLED_ELEMENTS:
        return f"array({', '.join(element(f) for f in range(rank))})"
    return f"transform(sequence(0, {rank - 1}), f -> {element('f')})"


def sum_terms(rank: int, term: ElementExpr) -> str:
    """Return SQL for ``term(0) + ... + term(rank - 1)``, summed from left to right."""
    if rank <= MAX_UNROLLED_TERMS:
        return f"({' + '.join(term(f) for f in range(rank))})"
    return f"aggregate(sequence(0, {rank - 1}), 0D, (total, f) -> total + {term('f')})"


def dot(left: str, right: str, rank: int, offset: int = 0) -> str:
    """Return SQL for the dot product of ``rank`` elements starting at ``offset``.

    The result is null if either vector is null.
    """
    return sum_terms(
        rank, lambda f: f"{left}[{offset} + {f}] * {right}[{offset} + {f}]"
    )


def double_literal(number: float) -> str:
    """Return a SQL double literal that represents ``number`` exactly."""
    return f"double('{float(number)!r}')"


def constant_vector(value: float, rank: int) -> str:
    return f"array_repeat({double_literal(value)}, {rank})"


def seeded_value(side: str, id_: str, factor: int | str, seed: int) -> str:
    """Return SQL for a deterministic uniform sample from [0, 1).

    The value depends only on the arguments, not on row order or task retries.
    """
    return _uniform_expr(_stream(side, id_, seed), factor)


def seeded_vector(side: str, id_: str, rank: int, seed: int) -> str:
    """Return SQL for a vector with one :func:`seeded_value` per factor."""
    samples = (
        f"transform(sequence(0L, {rank - 1}), f -> {_uniform_expr('stream', 'f')})"
    )
    return f"transform(array({_stream(side, id_, seed)}), stream -> {samples})[0]"


def _stream(side: str, id_: str, seed: int) -> str:
    return f"xxhash64(bigint({seed}), {side}, bigint({id_}))"


def _uniform_expr(stream: str, factor: int | str) -> str:
    return f"(shiftrightunsigned(xxhash64({stream}, bigint({factor})), 11) * {double_literal(2.0**-53)})"
