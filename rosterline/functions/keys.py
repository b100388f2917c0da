"""Key formats: UUID checks and keys derived from natural keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterline.functions.text import _col

# A UUID: 8-4-4-4-12 hex digits, any case.
UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def is_uuid(text) -> Column:
    return _col(text).rlike(UUID_PATTERN)


def uuid_from_hex(hex32) -> Column:
    """Format 32 hex digits as 8-4-4-4-12."""
    h = _col(hex32)
    return F.concat_ws("-", F.substr(h, F.lit(1), F.lit(8)), F.substr(h, F.lit(9), F.lit(4)),
                       F.substr(h, F.lit(13), F.lit(4)), F.substr(h, F.lit(17), F.lit(4)),
                       F.substr(h, F.lit(21), F.lit(12)))


def member_key(record_hash) -> Column:
    """Staging id derived from the member's fingerprint, so reruns agree."""
    return uuid_from_hex(record_hash)


def golden_key(team, name) -> Column:
    """Golden record id derived from its (team, name) key, so reruns agree."""
    return uuid_from_hex(F.md5(F.concat(_col(team), F.lit(":"), _col(name))))
