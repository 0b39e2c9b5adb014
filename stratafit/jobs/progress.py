"""Live progress reporting for training runs."""

from typing import TextIO

from pyspark.sql import SparkSession

from stratafit.errors import InvalidArgumentError
from stratafit.functions.numbers import SCIENTIFIC_FORMAT
from stratafit.storage.filesystem import HadoopPath


class ProgressReporter:
    """Prints each iteration's error to ``screen`` and appends it as a line to the file at ``path``.

    Both outputs are optional. The file is rewritten in full and closed on every update, because
    object stores do not expose writes until the file is closed.
    """

    def __init__(self, spark: SparkSession, path: str | None, screen: TextIO | None):
        self._file = HadoopPath(spark, path) if path else None
        self._screen, self._text = screen, ""
        if self._file and self._file.is_folder():
            raise InvalidArgumentError(f"progress path {path} is a folder")

    def begin(self) -> None:
        """Truncate the file so that lines from a previous run are not mistaken for current ones."""
        self._write("")

    def __call__(self, iteration: int, errors: list[float]) -> None:
        (mse,) = errors
        self._write(f"{self._text}{SCIENTIFIC_FORMAT % mse}\n")
        if self._screen:
            print(
                f"iteration {iteration}: mse {mse:.6f}", file=self._screen, flush=True
            )

    def _write(self, text: str) -> None:
        self._text = text
        if self._file:
            self._file.update_text(text)
