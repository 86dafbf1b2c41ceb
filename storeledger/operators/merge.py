"""Keeping a stored table in step with a full source snapshot.

The legacy loads ran three statements per dimension (update matched rows that
changed, insert new keys, stamp keys that left the source). For non-NULL keys
those touch disjoint rows, so one full outer join on the key computes the same
next state in a single shuffle, and the result is a new DataFrame rather than an
in-place update.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AUDIT_COLUMNS = ("created_at", "modified_at", "retired_at")
_SRC, _DIM = "__in_src", "__in_dim"


def as_of_literal(as_of: dt.datetime | None) -> Column:
    """The load time stamped on changed rows: one literal per load, cut to seconds."""
    stamp = (as_of or dt.datetime.now()).replace(microsecond=0, tzinfo=None)
    return F.lit(stamp).cast("timestamp_ntz")


def checked_keys(src: DataFrame, keys: list[str], present: str, what: str = "source") -> DataFrame:
    """Add the column ``present``, true in every row; fail the job when a key is NULL or repeated in ``src``.

    The count runs as a window partitioned by the key, and the key columns stay
    as they are, so a join on the key reuses that partitioning instead of
    shuffling again. The caller must read ``present``, or the check is pruned.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    bad_null = reduce(or_, [F.col(k).isNull() for k in keys])
    label = ", ".join(keys)
    repeated = F.concat(F.lit(f"repeated key ({label}) in {what}: "), F.concat_ws(", ", *[F.col(k).cast("string") for k in keys]))
    return (src.withColumn("__key_rows", n)
            .withColumn(present, F.when(bad_null, F.raise_error(F.lit(f"NULL key ({label}) in {what}")).cast("boolean"))
                        .when(F.col("__key_rows") > 1, F.raise_error(repeated).cast("boolean")).otherwise(F.lit(True)))
            .drop("__key_rows"))


def _changed(attrs: list[str], null_safe: bool) -> Column:
    """Some tracked attribute differs. Plain ``<>`` ignores changes to or from NULL."""
    if not attrs:
        return F.lit(False)
    tests = [
        ~F.col(f"d.{a}").eqNullSafe(F.col(f"s.{a}")) if null_safe
        else F.coalesce(F.col(f"d.{a}") != F.col(f"s.{a}"), F.lit(False))
        for a in attrs
    ]
    return reduce(or_, tests)


def sync_dimension(
    dim: DataFrame,
    src: DataFrame,
    keys: list[str],
    attrs: list[str],
    as_of: dt.datetime | None = None,
    *,
    insert_attrs: list[str] | None = None,
    null_safe: bool = False,
    restamp: bool = True,
    revive: bool = False,
    with_action: bool = False,
) -> DataFrame:
    """Next state of a type-1 dimension after loading snapshot ``src``.

    ``dim`` carries ``keys + attrs + created_at, modified_at, retired_at``;
    ``src`` carries ``keys + attrs``. Per key:

    * in both, some attribute ``<>`` is true: all attributes take the source
      values (NULLs too) and ``modified_at = as_of``  -> ``update``
    * in both otherwise: unchanged, an old ``retired_at`` included -> ``keep``
    * source only: new row, ``created_at = as_of``  -> ``insert``; attributes
      outside ``insert_attrs`` start NULL
    * dimension only: ``retired_at = as_of``, again on every run -> ``retire``

    ``null_safe`` also counts changes to or from NULL, ``restamp=False`` keeps
    the first retirement date, ``revive`` clears it when a key returns.
    A NULL or repeated source key fails the job.
    """
    stamp = as_of_literal(as_of)
    insert_attrs = attrs if insert_attrs is None else insert_attrs
    s = checked_keys(src.select(*keys, *attrs), keys, _SRC).alias("s")
    d = dim.select(*keys, *attrs, *AUDIT_COLUMNS).withColumn(_DIM, F.lit(True)).alias("d")
    joined = d.join(s, on=keys, how="full_outer")

    in_src = F.col(f"s.{_SRC}").isNotNull()
    in_dim = F.col(f"d.{_DIM}").isNotNull()
    changed = in_src & in_dim & _changed(attrs, null_safe)
    inserted = in_src & ~in_dim
    retired = in_dim & ~in_src

    def attr(a: str) -> Column:
        new_value = F.col(f"s.{a}") if a in insert_attrs else F.lit(None).cast(src.schema[a].dataType)
        return (F.when(changed, F.col(f"s.{a}"))
                .when(inserted, new_value)
                .otherwise(F.col(f"d.{a}")).alias(a))

    old_retired = F.col("d.retired_at")
    retired_at = F.when(inserted, F.lit(None).cast("timestamp_ntz"))
    retired_at = retired_at.when(retired, stamp if restamp else F.coalesce(old_retired, stamp))
    if revive:
        retired_at = retired_at.when(in_src & in_dim, F.lit(None).cast("timestamp_ntz"))
    retired_at = retired_at.otherwise(old_retired)

    cols = [
        *keys,
        *[attr(a) for a in attrs],
        F.when(inserted, stamp).otherwise(F.col("d.created_at")).alias("created_at"),
        F.when(changed, stamp).when(inserted, F.lit(None).cast("timestamp_ntz"))
         .otherwise(F.col("d.modified_at")).alias("modified_at"),
        retired_at.alias("retired_at"),
    ]
    if with_action:
        cols.append(F.when(changed, "update").when(inserted, "insert").when(retired, "retire")
                    .otherwise("keep").alias("action"))
    return joined.select(*cols)


def upsert(
    target: DataFrame,
    src: DataFrame,
    keys: list[str],
    *,
    check_keys: bool = True,
    with_action: bool = False,
) -> DataFrame:
    """MERGE: matched keys take the source row, new keys are added, the rest stay.

    A presence flag decides, not ``coalesce``, so a NULL in the source overwrites.
    """
    values = [c for c in src.columns if c not in keys]
    s = (checked_keys(src, keys, _SRC) if check_keys else src.withColumn(_SRC, F.lit(True))).alias("s")
    t = target.select(*keys, *values).withColumn(_DIM, F.lit(True)).alias("t")
    joined = t.join(s, on=keys, how="full_outer")
    in_src = F.col(f"s.{_SRC}").isNotNull()
    cols = [*keys, *[F.when(in_src, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in values]]
    if with_action:
        in_tgt = F.col(f"t.{_DIM}").isNotNull()
        cols.append(F.when(in_src & in_tgt, "update").when(in_src, "insert").otherwise("keep").alias("action"))
    return joined.select(*cols)


def action_counts(action: str = "action") -> list[Column]:
    """Aggregate expressions counting each sync action, for ``observe`` or ``agg``."""
    return [F.count_if(F.col(action) == a).alias(f"n_{a}") for a in ("insert", "update", "retire", "keep")]
