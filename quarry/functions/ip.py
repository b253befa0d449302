"""Dotted IPv4 addresses as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One octet 0-255 written in decimal without leading zeros.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9][0-9]|[0-9])"
# Exactly four such octets separated by dots.
IPV4 = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def ipv4_to_long(c: str | Column) -> Column:
    """``a.b.c.d`` to ``a*2^24 + b*2^16 + c*2^8 + d`` as bigint; null when malformed."""
    c = F.col(c) if isinstance(c, str) else c
    parts = F.split(c, r"\.", -1)
    octet = [F.get(parts, i).cast("bigint") for i in range(4)]
    number = (
        F.shiftleft(octet[0], 24)
        .bitwiseOR(F.shiftleft(octet[1], 16))
        .bitwiseOR(F.shiftleft(octet[2], 8))
        .bitwiseOR(octet[3])
    )
    return F.when(c.rlike(IPV4), number)
