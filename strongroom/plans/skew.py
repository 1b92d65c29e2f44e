"""Joins that stay balanced when a few keys hold a large share of the rows.

A sort-merge join sends every row of a key to one task, so a key holding a
third of a fact table makes one task do a third of the work. ``hot_key_join``
finds such keys from a small sample of the fact side's key column and salts
them: each fact row of a hot key gets one of ``SALTS`` salt values (from a
hash of the row, so a recomputed task assigns the same salt), and the
dimension rows of hot keys are replicated once per salt. The join then runs on
``(key, salt)``, which spreads a hot key over ``SALTS`` tasks. Cold keys keep
salt 0 and a single dimension copy. Both sides are scanned once; only the
dimension rows of hot keys are copied, at most ``SALTS / HOT_SHARE`` rows.
Every fact row meets exactly one copy of its dimension row, so the result is
the plain join, row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A key is hot when its sampled share of rows is at least this fraction.
HOT_SHARE = 0.01
# Sampled share of the fact side used to find hot keys.
SAMPLE_FRACTION = 0.01
# Tasks a hot key is spread over.
SALTS = 32

_SALT = "_salt"


def find_hot_keys(fact: DataFrame, key: str, share: float = HOT_SHARE,
                  fraction: float = SAMPLE_FRACTION, seed: int = 17) -> list:
    """Keys whose estimated share of ``fact``'s rows is at least ``share``.

    Reads only the key column of a Bernoulli sample; the per-key counts stay
    distributed and only the keys above the share reach the driver: at most ``1 / share`` of them.
    """
    counts = (fact.select(key).where(F.col(key).isNotNull())
              .sample(fraction=fraction, seed=seed).groupBy(key).count().cache())
    try:
        total = counts.agg(F.sum("count")).first()[0]
        if not total:
            return []
        rows = (counts.where(F.col("count") >= F.lit(max(share * total, 2.0))).collect())
    finally:
        counts.unpersist()
    return [r[key] for r in rows]


def hot_key_join(fact: DataFrame, dim: DataFrame, key: str | list[str], how: str = "inner",
                 hot_keys: list | None = None, salts: int = SALTS,
                 hot_on: str | None = None) -> DataFrame:
    """``fact.join(dim, key, how)`` with hot keys salted across ``salts`` tasks.

    ``key`` is a column or a list of columns; ``dim`` must hold at most one row
    per key (a conformed dimension or an aggregate on the key). Hot values are
    looked for in ``hot_on`` (the first key column by default). ``how`` is one
    of ``inner``, ``left``, ``left_semi`` and ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    keys = [key] if isinstance(key, str) else list(key)
    hot_col = hot_on or keys[0]
    hot = find_hot_keys(fact, hot_col) if hot_keys is None else hot_keys
    keeps_unmatched = how in ("left", "left_anti")
    if not hot and not keeps_unmatched:
        return fact.join(dim, keys, how)
    is_hot = F.col(hot_col).isin(hot) if hot else F.lit(False)
    # rows without a key match nothing, wherever they go, so they are spread as well
    spread = is_hot | F.col(hot_col).isNull() if keeps_unmatched else is_hot
    atomic = [f.name for f in fact.schema.fields
              if not isinstance(f.dataType, (T.MapType, T.ArrayType, T.StructType))]
    row_hash = F.xxhash64(*[F.col(c) for c in atomic])
    salted_fact = fact.withColumn(
        _SALT, F.when(spread, F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)).cast("int"))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = dim.withColumn(_SALT, F.explode(copies))
    return salted_fact.join(salted_dim, keys + [_SALT], how).drop(_SALT)
