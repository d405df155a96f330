"""Order-preserving buckets for splitting one key's ordered rows into chunks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNIFICANT_BITS = 20


def ordered_bucket(x: Column, bits: int = SIGNIFICANT_BITS) -> Column:
    """A bucket id that never decreases as the non-negative bigint ``x`` grows.

    The bucket keeps the top ``bits`` significant bits of ``x`` together with
    its magnitude, so it needs no knowledge of the value range: log positions,
    offsets and epoch microseconds all split into about 2**bits buckets per
    doubling.  Used to cut a hot key's ordered rows into many chunks.
    """
    v = F.greatest(x.cast("bigint"), F.lit(1))
    magnitude = F.floor(F.log2(v.cast("double"))).cast("int") + 1
    shift = F.greatest(magnitude - F.lit(bits), F.lit(0))
    return (magnitude.cast("bigint") * F.lit(1 << (bits + 2))) + F.call_function("shiftright", v, shift)
