"""Applying batches of changes to keyed tables.

A batch is a table of changes, each with a sequence number.  Every change is
turned into keyed *puts* (write this row under this key) and *deletes*
(remove this key); an update that moves a row to a new key is a delete of
the old key followed by a put of the new one.  Per key only the last event
counts, which makes the result independent of the order the rows arrive
in, and makes applying the same batch twice the same as applying it once.

Only the changes are shuffled to find the last event per key; the target
meets them through one anti join on the touched keys, so a large target
with a small batch is never regrouped as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.dates import ntz_literal
from ledgerlens.functions.ranking import number_in_order

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def apply_changes(target: DataFrame, changes: DataFrame, key: str, sequence: str = "seq") -> DataFrame:
    """The target after an ordered batch of changes.

    ``changes`` has ``sequence``, ``op`` (insert, update or delete), ``old_key``
    (the key an update or delete addresses) and the target's columns holding
    the new row (ignored for deletes).
    """
    columns = target.columns
    row = F.struct(*[F.col(c) for c in columns])
    puts = changes.where(F.col("op").isin(INSERT, UPDATE)).select(
        F.col(key).alias("_key"), F.col(sequence).alias("_seq"), F.lit(1).alias("_sub"),
        F.lit(True).alias("_put"), row.alias("_row"),
    )
    deletes = changes.where(F.col("op").isin(UPDATE, DELETE)).select(
        F.col("old_key").cast(target.schema[key].dataType).alias("_key"), F.col(sequence).alias("_seq"),
        F.lit(0).alias("_sub"), F.lit(False).alias("_put"), F.lit(None).cast(row_type(target)).alias("_row"),
    )
    last = (
        puts.unionByName(deletes)
        .groupBy("_key")
        .agg(F.max_by(F.struct("_put", "_row"), F.struct("_seq", "_sub")).alias("_last"))
    )
    untouched = target.join(last.select(F.col("_key").alias(key)), key, "left_anti")
    written = last.where(F.col("_last._put")).select("_last._row.*")
    return untouched.unionByName(written)


def row_type(df: DataFrame) -> str:
    return df.schema.simpleString()


def sync_inserts(target: DataFrame, inserted: DataFrame, key: str) -> DataFrame:
    """Add newly inserted rows (a later insert of an existing key replaces it)."""
    changes = inserted.select(
        F.lit(1).cast("long").alias("seq"), F.lit(INSERT).alias("op"),
        F.lit(None).cast(target.schema[key].dataType).alias("old_key"), *target.columns,
    )
    return apply_changes(target, changes, key)


def changed(old: Sequence[Column], new: Sequence[Column], null_safe: bool = True) -> Column:
    """True when any new value differs from the old one.  With ``null_safe``
    a change to or from NULL counts; without it such a change is missed, as
    with a plain ``!=``."""
    cond = F.lit(False)
    for o, n in zip(old, new):
        diff = ~o.eqNullSafe(n) if null_safe else F.coalesce(o != n, F.lit(False))
        cond = cond | diff
    return cond


def sync_updates(target: DataFrame, updates: DataFrame, key: str, null_safe: bool = True) -> DataFrame:
    """Rewrite rows whose key or values changed.

    ``updates`` holds ``old_<col>`` and ``new_<col>`` for each target column.
    A changed row is replaced: its old key is removed and the new row put
    under the new key.  An update of a key that the target lacks changes nothing.
    """
    cols = target.columns
    updates = updates.join(target.select(F.col(key).alias(f"old_{key}")), f"old_{key}", "left_semi")
    is_changed = changed([F.col(f"old_{c}") for c in cols], [F.col(f"new_{c}") for c in cols], null_safe)
    changes = updates.where(is_changed).select(
        F.lit(1).cast("long").alias("seq"), F.lit(UPDATE).alias("op"),
        F.col(f"old_{key}").alias("old_key"), *[F.col(f"new_{c}").alias(c) for c in cols],
    )
    return apply_changes(target, changes, key)


def sync_deletes(target: DataFrame, deleted_keys: DataFrame, key: str) -> DataFrame:
    """Remove the rows whose key is in ``deleted_keys``."""
    return target.join(deleted_keys.select(key).distinct(), key, "left_anti")


def upsert_latest(target: DataFrame, changes: DataFrame, key: str, sequence: str = "seq") -> DataFrame:
    """Merge full-row changes: the latest change per key replaces the row, and
    keys the target lacks are inserted.  ``changes`` has the target's columns
    and ``sequence``."""
    batch = changes.select(
        F.col(sequence).alias("seq"), F.lit(UPDATE).alias("op"), F.col(key).alias("old_key"), *target.columns
    )
    return apply_changes(target, batch, key)


def prepare_rows(
    rows: DataFrame,
    existing: DataFrame,
    key: str,
    order_by: str,
    defaults: Mapping[str, Column],
    as_of,
    stamp_column: str = "last_update",
    schema_of: DataFrame | None = None,
) -> DataFrame:
    """Complete a batch of new rows before they are appended.

    Columns absent from ``rows`` take their ``defaults`` (an explicit NULL in
    a given column stays NULL); ``key`` gets new ids after the current
    maximum of ``existing``, numbered in ``order_by`` order; ``stamp_column``
    is set to ``as_of``.  Output columns follow ``schema_of`` (default
    ``existing``).
    """
    layout = schema_of if schema_of is not None else existing
    current_max = existing.agg(F.max(key).alias("m")).first()["m"] or 0
    numbered = number_in_order(rows, order_by, "_new_id", start=current_max + 1)
    out = []
    for f in layout.schema.fields:
        if f.name == key:
            expr = F.col("_new_id")
        elif f.name == stamp_column:
            expr = ntz_literal(as_of) if isinstance(f.dataType, T.TimestampNTZType) else F.lit(as_of)
        elif f.name in rows.columns:
            expr = F.col(f.name)
        elif f.name in defaults:
            expr = defaults[f.name]
        else:
            expr = F.lit(None)
        out.append(expr.cast(f.dataType).alias(f.name))
    return numbered.select(*out)
