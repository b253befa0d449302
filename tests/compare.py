"""Row comparison between Spark results and DuckDB results."""

import datetime
import decimal
import math


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, decimal.Decimal)):
        return (2, decimal.Decimal(v).normalize())
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, decimal.Decimal(repr(round(v, 6))).normalize())
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, datetime.date):
        return (4, v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (5, bytes(v))
    if isinstance(v, dict):
        return (6, tuple(sorted((str(k), _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return (7, tuple(_norm(x) for x in v))
    return (8, str(v))


def normalise(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows):
    got = normalise(spark_rows)
    exp = normalise(duck_rows)
    if got != exp:
        gs, es = set(got), set(exp)
        only_got = [r for r in got if r not in es][:5]
        only_exp = [r for r in exp if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected; only in result: {only_got}; only expected: {only_exp}"
        )
