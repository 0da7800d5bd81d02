"""Format-preserving pseudonymization of PII in text.

A pseudonym depends only on the value and a secret, so equal values map consistently across documents,
tasks and runs without a lookup table or a shuffle. Anyone with the secret can reverse the mapping.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from creditloom.llm.feistel import FeistelCipher
from creditloom.llm.personal_formats import PII_FORMATS
from creditloom.llm.rows import column, pack_rows, unpack_rows
from creditloom.llm.texts import apply_row_udf

# A match must not be part of a longer word or decimal number, though a date may be followed by an ISO 8601 time.
_STARTS = r"(?<!\w)(?<!\d\.)"
_ENDS = r"(?:(?!\w|\.\d)|(?=T\d\d:))"
_NON_PII_MARKER_BYTES = bytes(
    byte for byte in range(256) if chr(byte) not in "0123456789@"
)
_RESULT_SCHEMA = (
    "text BINARY, pseudonyms ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
)


def pseudonymize(
    docs: DataFrame,
    secret: str | bytes,
    kinds: Collection[str] = tuple(PII_FORMATS),
    text_column: str = "text",
) -> DataFrame:
    """Replace valid PII throughout the text, and add a ``pseudonyms`` column with each replacement's kind and span.

    Supported ``kinds`` are email, iban, ipv4, date, ssn, phone and card. Matches with a wrong check
    digit, an invalid date or an out-of-range field are left unchanged, as is all other text. Text
    length is preserved; spans are 0-based, end-exclusive character offsets. Null and empty texts
    are returned unchanged, with no spans.
    """
    return _permute_values(docs, secret, kinds, text_column, backward=False)


def depseudonymize(
    docs: DataFrame,
    secret: str | bytes,
    kinds: Collection[str] = tuple(PII_FORMATS),
    text_column: str = "text",
) -> DataFrame:
    """Reverse ``pseudonymize``, given the same secret and kinds."""
    return _permute_values(docs, secret, kinds, text_column, backward=True).drop(
        "pseudonyms"
    )


def derive_corpus_secret(docs: DataFrame, text_column: str = "text") -> str:
    """Derive a secret by hashing the corpus. It requires all the raw texts and changes if any of them does."""
    digests = (
        F.sum(xxhash64(lit(salt), column(text_column)).cast("decimal(28)"))
        for salt in range(2)
    )
    return str(tuple(docs.agg(*digests).first()))


def _permute_values(
    docs: DataFrame,
    secret: str | bytes,
    kinds: Collection[str],
    text_column: str,
    backward: bool,
) -> DataFrame:
    if not kinds or set(kinds) - set(PII_FORMATS):
        raise ValueError(
            f"Choose kinds of personal data among {', '.join(PII_FORMATS)}."
        )
    permute = partial(FeistelCipher(secret).permute_fields, backward=backward)
    alternatives = "|".join(
        f"(?P<{kind}>{regex})"
        for kind, (regex, _) in PII_FORMATS.items()
        if kind in kinds
    )
    pattern = re.compile(f"{_STARTS}(?:{alternatives}){_ENDS}", re.ASCII)

    def replace_pii(
        text: bytes | None,
    ) -> tuple[bytes | None, list[tuple[str, int, int]]]:
        spans = []

        def replace_match(match: re.Match) -> str:
            if pseudonym := PII_FORMATS[match.lastgroup][1](match[0], permute):
                spans.append((match.lastgroup, *match.span()))
            return pseudonym or match[0]

        if text and text.translate(None, _NON_PII_MARKER_BYTES):
            text = pattern.sub(
                replace_match, text.decode(errors="surrogateescape")
            ).encode(errors="surrogateescape")
        return text, spans

    packed_df = pack_rows(
        docs,
        result=apply_row_udf(
            replace_pii, _RESULT_SCHEMA, column(text_column).cast("binary")
        ),
    )
    updated_row = col("row").withField(
        f"`{text_column}`", col("result.text").cast("string")
    )
    return unpack_rows(
        packed_df.select(updated_row.alias("row"), "result.pseudonyms"), "pseudonyms"
    )
