"""Joins that split hot keys over several tasks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more rows than this on the big side of a join is split across tasks.
HOT_KEY_ROWS = 1_000_000
# Number of tasks a hot key is split into.
HOT_KEY_SALTS = 64


def hot_keys(df: DataFrame, keys: list[str], hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Key values held by more than ``hot_rows`` rows.

    A partially-combined count per key; at most ``rows / hot_rows`` keys
    qualify, so the result is small by construction and is broadcast.
    """
    return F.broadcast(
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > hot_rows)
        .select(*keys, F.lit(True).alias("_hot"))
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key,
    how: str,
    salt_cols: list[str],
    hot_rows: int = HOT_KEY_ROWS,
    salts: int = HOT_KEY_SALTS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Equi-join on ``key`` (a column name or a list) that splits hot keys of ``big`` over ``salts`` tasks.

    Rows of ``big`` whose key is hot get a salt from a hash of ``salt_cols``
    (deterministic, so a retried task gives the same split); the matching
    rows of ``small`` are copied once per salt.  Cold keys keep salt 0 and
    are joined as usual, so only the few hot keys' rows of ``small`` are
    replicated.  ``how`` is ``inner`` or ``left`` (``big`` on the left).
    Rows with a NULL key match nothing and are spread in the same way.
    Finding hot keys reads ``big`` once more, so ``big`` should be a cheap
    scan (for example of a table written earlier in the run); otherwise pass
    ``hot``, a key table from ``hot_keys`` over a cheaper stand-in.  Which
    keys count as hot only changes how rows are spread, never the result.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if hot is None:
        hot = hot_keys(big, keys, hot_rows)
    b = big.join(hot, keys, "left").withColumn(
        "_salt",
        F.when(F.col("_hot") | reduce(Column.__or__, [F.col(k).isNull() for k in keys]), F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salts)))
        .otherwise(F.lit(0))
        .cast("long"),
    ).drop("_hot")
    s = (
        small.join(hot, keys, "left")
        .withColumn(
            "_salt",
            F.explode(
                F.when(F.col("_hot"), F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long")))
                .otherwise(F.array(F.lit(0).cast("long")))
            ),
        )
        .drop("_hot")
    )
    return b.join(s, keys + ["_salt"], how).drop("_salt")
