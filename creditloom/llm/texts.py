"""Helpers for applying row-wise Arrow UDFs to text and for word tokenization."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from creditloom.llm.rows import column

# Lowercases A-Z and replaces non-alphanumeric ASCII with spaces. Non-ASCII bytes are unchanged.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def to_utf8_bytes(text_column: str) -> Column:
    """Cast a text column to binary to skip decoding and tolerate invalid UTF-8. Nulls become empty bytes."""
    return coalesce(column(text_column).cast("string"), lit("")).cast("binary")


def apply_row_udf(
    function: Callable[..., Any], result_type: str, *arguments: Column
) -> Column:
    """Apply a function row by row in an Arrow UDF, converting only one row at a time to Python objects."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            [
                function(*(scalar.as_py() for scalar in row))
                for row in zip(*arrays, strict=True)
            ],
            arrow_type,
        )

    return arrow_udf(process_batch, spark_type)(*arguments)


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into tokens of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_WORD_TRANSLATION_TABLE).split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return the CRC32 hash of each word in a uint64 array."""
    return np.fromiter(map(crc32, words), np.uint64, len(words))
