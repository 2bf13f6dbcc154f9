"""Identifier clean-up and hashing.

Identifiers arrive MD5-hashed.  Before any match, values that cannot identify a
device become null: null, empty or blank text, and the all-zero IDFA in raw or
hashed form.  Nothing else is changed (no trimming, case change or rehash).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The all-zero IDFA that iOS reports when ad tracking is limited, and its MD5.
ZERO_IDFA = "00000000-0000-0000-0000-000000000000"
ZERO_IDFA_MD5 = "9f89c84a559f573636a47ff8daed0d33"


def usable(value: Column) -> Column:
    """``value`` unless it is null, empty or only blanks."""
    return F.when(~value.rlike(r"^\s*$"), value)


def usable_idfa(value: Column) -> Column:
    """An IDFA (raw or MD5) that can identify a device, else null."""
    return F.when(~value.isin(ZERO_IDFA, ZERO_IDFA_MD5), usable(value))


def md5_text(value: Column) -> Column:
    """MD5 of the UTF-8 bytes of ``value`` as 32 lowercase hex digits; null stays null."""
    return F.md5(value.cast("binary"))
