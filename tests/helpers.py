import collections
import datetime
import decimal
import math


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def bag(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(x) if isinstance(x, float) else str(x)) for x in row
                 if not isinstance(x, float))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(df, con, sql):
    """The Spark result equals the reference rows as a multiset; floats compare within 1e-9."""
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    exp = [tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()]
    assert len(got) == len(exp), (len(got), len(exp))
    g, e = bag(got), bag(exp)
    if g == e:
        return
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    for a, b in zip(got, exp):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), (a, b)
