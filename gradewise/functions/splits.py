"""Train/holdout assignment as pure column expressions (no shuffle, no sort)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
HOLDOUT = "holdout"


def _threshold_hex(fraction: float) -> str:
    """Eight lower-case hex digits of ``fraction * 2**32`` (0.7 gives 'b3333333')."""
    if not 0.0 < fraction < 1.0:
        raise ValueError(f"train fraction must lie strictly between 0 and 1, got {fraction}")
    return format(int(fraction * 2**32), "08x")


def keyed_side(key: str | Column, seed: int = 42, train_fraction: float = 0.7) -> Column:
    """'train' or 'holdout' from an md5 of ``'<seed>:<key>'``.

    The side of a row depends only on its key and the seed, so copies of a
    row share a side and the split ignores partitioning and row order.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))
    return F.when(F.substring(digest, 1, 8) < F.lit(_threshold_hex(train_fraction)), F.lit(TRAIN)).otherwise(
        F.lit(HOLDOUT)
    )


def uniform_hash(seed: int, *cols: str | Column) -> Column:
    """A pseudo-random double in [0, 1) determined by the seed and the given columns."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.xxhash64(F.lit(seed), *parts)
    # Keep the low 53 bits so the quotient is exact in double precision.
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def random_side(seed: int = 42, train_fraction: float = 0.7, *cols: str | Column) -> Column:
    """'train' with probability ``train_fraction``, independently per row.

    Without columns this draws ``rand(seed)``: every evaluation on the same
    partitioning gives the same sides, and copies of a row may land apart.
    With columns the draw is a hash of those columns and the seed, which
    stays identical when a lost partition is recomputed in another order.
    """
    draw = uniform_hash(seed, *cols) if cols else F.rand(seed)
    return F.when(draw < F.lit(train_fraction), F.lit(TRAIN)).otherwise(F.lit(HOLDOUT))
