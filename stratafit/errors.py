"""Exception types raised by this package."""


class StratafitError(Exception):
    """Base class of all errors raised by this package."""


class InvalidArgumentError(StratafitError, ValueError):
    """A parameter is outside its valid range."""


class MissingInputError(StratafitError, FileNotFoundError):
    """An input path does not exist, or nothing has been published there."""


class EmptyInputError(StratafitError):
    """The input contains no valid ratings to train on."""

    def __str__(self) -> str:
        return "there is no rating with both ids and a finite value to train on"


class RejectedInputError(StratafitError):
    """Strict mode found invalid rows that would otherwise have been dropped."""


class MatrixTooLargeError(StratafitError):
    """A dense matrix would exceed the cell limit."""


class DivergenceError(StratafitError):
    """Training produced NaN or infinite factors; the argument is the number of affected vectors."""

    def __str__(self) -> str:
        return (
            f"{self.args[0]} vectors are not finite; take smaller steps by raising beta or tau0,"
            " or lower the rank"
        )


class NotConvergedError(StratafitError):
    """An iterative algorithm reached its iteration limit before converging."""


class StateMismatchError(StratafitError):
    """Stored state was produced with different settings or input."""
