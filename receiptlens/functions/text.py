"""Text normalisation for names and barcodes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def fold_name(c: Column) -> Column:
    """Fold a brand name: strip surrounding white space and lower-case by Unicode rules."""
    return F.lower(strip_space(c))


def zero_pad(c: Column, width: int) -> Column:
    """Left-pad with zeros to ``width`` characters; longer text is left as it is."""
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))
