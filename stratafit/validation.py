"""Parameter validation, run before any work starts."""

import math
from collections.abc import Collection
from numbers import Integral, Real

from stratafit.errors import InvalidArgumentError

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def require_int(
    name: str, value: int, low: int = LONG_MIN, high: int = LONG_MAX
) -> None:
    """Raise ``InvalidArgumentError`` unless ``value`` is an integer in ``[low, high]``."""
    if isinstance(value, bool) or not isinstance(value, Integral):
        raise InvalidArgumentError(f"{name} must be a whole number, not {value!r}")
    if value < low:
        raise InvalidArgumentError(f"{name} must be at least {low}, not {value}")
    if value > high:
        raise InvalidArgumentError(f"{name} must be at most {high}, not {value}")


def require_non_negative(name: str, value: float) -> None:
    if (
        isinstance(value, bool)
        or not isinstance(value, Real)
        or not 0 <= value < math.inf
    ):
        raise InvalidArgumentError(
            f"{name} must be a finite number that is not negative, not {value!r}"
        )


def require_positive(name: str, value: float, high: float = math.inf) -> None:
    require_non_negative(name, value)
    if value == 0:
        raise InvalidArgumentError(f"{name} must be above 0")
    if value > high:
        raise InvalidArgumentError(f"{name} must be at most {high}, not {value}")


def require_choice(name: str, value: str, choices: Collection[str]) -> None:
    if value not in choices:
        raise InvalidArgumentError(
            f"{name} must be one of {', '.join(choices)}, not {value!r}"
        )
