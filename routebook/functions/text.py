"""Text comparison as the back-office database does it.

Text keys in the back office compare ignoring case, accents and trailing spaces.
Spark's ICU collation ``UNICODE_CI_AI_RTRIM`` gives the same equality, so
grouping, joining and de-duplicating on a collated column needs no
hand-written normalisation and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SOURCE_COLLATION = "UNICODE_CI_AI_RTRIM"


def text_key(col: Column | str) -> Column:
    """The column under the back office's case-, accent- and trailing-space-blind collation."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, SOURCE_COLLATION)


def binary(col: Column | str) -> Column:
    """The column back under plain binary collation (for min/max spelling)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, "UTF8_BINARY")


# Characters the request handlers strip from both ends of a text field:
# space, tab, newline, carriage return, NUL and vertical tab.
_TRIM_PATTERN = r"^[ \t\n\r\x00\x0B]+|[ \t\n\r\x00\x0B]+$"


def trimmed(col: Column | str) -> Column:
    """Strip whitespace at both ends, as the request handlers do."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _TRIM_PATTERN, "")
