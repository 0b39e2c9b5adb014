"""Number parsing and formatting for rating files and dense matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stratafit.functions.arrays import to_matrix

# The grammar of the text formats, as Java regular expressions that never backtrack.
WHITESPACE_PATTERN = r"[ \t\r]*+"
ID_PATTERN = r"[+-]?[0-9]++"
RATING_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# printf formats for exported matrices.
SCIENTIFIC_FORMAT = "%.18e"
FIVE_DECIMALS_FORMAT = "%.5f"


def pad_pattern(pattern: str) -> str:
    """Extend the pattern to allow leading and trailing whitespace."""
    return WHITESPACE_PATTERN + pattern + WHITESPACE_PATTERN


def matches_pattern(text: str, pattern: str) -> str:
    """Return a SQL predicate that is true if the pattern matches the entire text."""
    return rf"({text} RLIKE r'(?s)\A{pattern}\z')"


def is_blank(line: str) -> str:
    return matches_pattern(line, WHITESPACE_PATTERN)


def parse_decimal(field: str) -> str:
    """Return SQL that parses a finite ASCII decimal to the nearest double, or null if invalid."""
    # Spark would re-parse the text for each comparison. Modulo infinity leaves a finite number
    # unchanged and turns an overflowed one into NaN.
    number = f"nanvl(try_cast({field} AS double) % double('inf'), NULL)"
    return f"IF({matches_pattern(field, pad_pattern(DECIMAL_PATTERN))}, {number}, NULL)"


def format_lines(matrix: np.ndarray, number_format: str) -> str:
    """Format the rows as comma-separated lines with a single printf-style formatting call."""
    line_format = ",".join([number_format] * matrix.shape[1])
    return "\n".join([line_format] * len(matrix)) % tuple(matrix.ravel().tolist())


def format_vector(vector: str, rank: int, number_format: str) -> Column:
    """Format a vector's ``rank`` values with a printf format and join them with commas.

    Spark's ``format_string`` rounds half up from a double's shortest decimal representation.
    Exports need C's behaviour, which rounds half to even from the exact binary value.
    """

    @F.arrow_udf("string")
    def vector_text(vectors: pa.Array) -> pa.Array:
        return pc.split_pattern(
            format_lines(to_matrix(vectors, rank), number_format), "\n"
        ).values

    return vector_text(vector)


def format_shortest(number: str) -> Column:
    """Format a double as its shortest round-trip string, with no exponent or trailing point."""

    @F.arrow_udf("string")
    def shortest_text(numbers: pa.Array) -> pa.Array:
        encoded = numbers.dictionary_encode()
        without_negative_zero = encoded.dictionary.to_numpy() + 0.0
        texts = [np.format_float_positional(x, trim="-") for x in without_negative_zero]
        return pa.array(texts, pa.string()).take(encoded.indices)

    return shortest_text(number)
