"""Joins of a large, possibly skewed table with a per-key lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables of at most this many bytes, written as JSON, are broadcast to every executor.
DEFAULT_BROADCAST_BYTES = 32 << 20
# Number of salt buckets a hot key is spread over when the lookup side is too big to broadcast.
DEFAULT_SALT_BUCKETS = 64
_SALT = "__gw_salt"


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join ``big`` to ``lookup`` (at most one row per key) without a hot-key task.

    The lookup side is materialized once with a reliable checkpoint (in the
    session's shared checkpoint folder), which both bounds its size exactly
    and keeps the join from recomputing it.  When it is small enough it is
    broadcast, so the big side is never shuffled.  Otherwise both sides are
    salted: each big row picks one of ``salt_buckets`` buckets from a hash of
    ``salt_by`` columns, and each lookup row is copied once per bucket, so a
    key that holds a large share of the big side is spread over many tasks.
    """
    if how not in ("inner", "left"):
        raise ValueError("lookup_join supports inner and left joins")
    on = list(on)
    lookup = lookup.checkpoint(eager=True)
    size = lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    if size <= broadcast_bytes:
        return big.join(F.broadcast(lookup), on=on, how=how)
    salt_cols = [F.col(c) for c in (salt_by or big.columns)]
    salted_big = big.withColumn(_SALT, F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    salted_lookup = lookup.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_big.join(salted_lookup, on=on + [_SALT], how=how).drop(_SALT)
