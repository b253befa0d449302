"""Column expressions shared by the operators. All are built-in Spark expressions."""

from quarry.functions.text import (
    PLAIN_DECIMAL,
    YMD_DATE,
    field,
    fields,
    is_plain_decimal,
    parse_ymd,
    tokens,
)
from quarry.functions.ip import IPV4, ipv4_to_long

__all__ = [
    "IPV4",
    "PLAIN_DECIMAL",
    "YMD_DATE",
    "field",
    "fields",
    "ipv4_to_long",
    "is_plain_decimal",
    "parse_ymd",
    "tokens",
]
