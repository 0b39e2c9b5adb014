"""Detect and escape file names that have special meaning to Spark or the file system."""

from typing import NamedTuple


class CompressionCodec(NamedTuple):
    """A compression format's magic bytes and Arrow codec name (None if unsupported by Arrow)."""

    signature: bytes
    codec: str | None


# File extensions that Spark's text source treats as compressed, with their magic bytes.
# Hadoop's LZ4 and Snappy files start with a 32-bit block length, which is well below 16 MiB.
CODECS_BY_EXTENSION = {
    "gz": CompressionCodec(b"\x1f\x8b", "gzip"),
    "gzip": CompressionCodec(b"\x1f\x8b", "gzip"),
    "bz2": CompressionCodec(b"BZh", "bz2"),
    "zst": CompressionCodec(b"\x28\xb5\x2f\xfd", "zstd"),
    "zstd": CompressionCodec(b"\x28\xb5\x2f\xfd", "zstd"),
    "deflate": CompressionCodec(b"\x78", None),
    "lz4": CompressionCodec(b"\x00", None),
    "snappy": CompressionCodec(b"\x00", None),
}

STAGED_NAME_MARKER = ".staged-name"


def infer_codec(name: str) -> CompressionCodec | None:
    """Return the compression codec that Spark infers from the file extension, if any."""
    _, dot, extension = name.rpartition(".")
    return CODECS_BY_EXTENSION.get(extension.lower()) if dot else None


def escape_file_name(name: str) -> str:
    """Escape a file name so that it is valid on HDFS and Spark reads the file as plain text.

    Most names are unchanged. Escaping is collision-free and reversed by :func:`original_name_expr`.
    """
    if (
        ":" in name
        or infer_codec(name)
        or name.endswith((STAGED_NAME_MARKER, "._COPYING_"))
    ):
        return name.replace("%", "%25").replace(":", "%3A") + STAGED_NAME_MARKER
    return name


def original_name_expr(encoded_expr: str) -> str:
    """Build SQL that recovers the original file name from Spark's listing, keeping ``+`` literal."""
    decoded_expr = f"IF(contains({encoded_expr}, '%'), url_decode(replace({encoded_expr}, '+', '%2B')), {encoded_expr})"
    stem_expr = (
        f"left({decoded_expr}, length({decoded_expr}) - {len(STAGED_NAME_MARKER)})"
    )
    unescaped_expr = f"replace(replace({stem_expr}, '%3A', ':'), '%25', '%')"
    return f"IF(endswith({encoded_expr}, '{STAGED_NAME_MARKER}'), {unescaped_expr}, {decoded_expr})"


FILE_NAME_EXPR = original_name_expr("_metadata.file_name")
URI_FILE_NAME_EXPR = original_name_expr("substring_index(uri, '/', -1)")
IS_COMPRESSED = (
    rf"(_metadata.file_name RLIKE r'(?i)\.({'|'.join(CODECS_BY_EXTENSION)})$')"
)
