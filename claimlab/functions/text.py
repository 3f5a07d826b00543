"""Word splitting and hashing of claim text, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a maximal run of Unicode letters or digits; anything else separates words.
WORD_SEPARATOR = r"[^\p{L}\p{N}]+"

#: Unicode White_Space characters: a text made only of these is blank.
WHITE_SPACE_CLASS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def words(text: str | Column = "text") -> Column:
    """Lower-cased words of a text; null for a null text, empty for a wordless one."""
    col = F.col(text) if isinstance(text, str) else text
    return F.transform(F.filter(F.split(col, WORD_SEPARATOR), lambda w: w != ""), F.lower)


def token_bucket(token: Column, n_features: int) -> Column:
    """(first 8 hex digits of the token's MD5, as an unsigned integer) mod n_features."""
    return (F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("bigint")
            % F.lit(n_features)).cast("int")


def is_blank(text: str | Column = "text") -> Column:
    """True for an empty text or one of white space only (tabs, CR, LF, no-break spaces...)."""
    col = F.col(text) if isinstance(text, str) else text
    return col.rlike(f"^{WHITE_SPACE_CLASS}*$")
