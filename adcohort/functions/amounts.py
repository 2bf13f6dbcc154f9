"""Payment amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"


def parse_amount(text: Column) -> Column:
    """Amount from a JSON number or numeric text, rounded half up to cents.

    Surrounding blanks are ignored; thousands separators, empty or non-numeric
    text, and values too large for ``decimal(18,2)`` give null.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    # The cast reads every digit and rounds once.
    return trimmed.try_cast(AMOUNT_TYPE)
