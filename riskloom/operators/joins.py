"""Skew-aware left joins to lookup tables with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.layout import sample_column, get_num_slices
from riskloom.sources.scratch import materialize

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 2**20
_MAX_SALTS = 1024
_SAMPLES_PER_SALT = 100


def can_broadcast(df: DataFrame, limit_factor: int = 1) -> bool:
    """Check whether a DataFrame is within the broadcast limits, estimating its size on the executors.

    ``limit_factor`` scales the limits, for joins where a shuffle would be very expensive.
    """
    row_bytes = sum(
        (_estimate_column_bytes(name, dtype) for name, dtype in df.dtypes),
        F.lit(0).cast("long"),
    )
    count, size = df.agg(F.count("*"), F.sum(row_bytes)).first()
    return (
        count <= limit_factor * MAX_BROADCAST_ROWS
        and (size or 0) <= limit_factor * MAX_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame, limit_factor: int = 1) -> DataFrame:
    """Add a broadcast hint if the DataFrame is within the limits. Otherwise fall back to a shuffle join."""
    return F.broadcast(df) if can_broadcast(df, limit_factor) else df


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    limit_factor: int = 1,
    salt_by: Column | None = None,
) -> DataFrame:
    """Left join a typically small lookup table using null-safe equality.

    The lookup is broadcast only if its measured size is within the limits. Otherwise the join shuffles, and skewed
    keys are salted by ``salt_by`` if given, or left to adaptive query execution. With no join keys, the lookup's
    single row is read through scalar subqueries.
    """
    if not on:
        return rows.withColumns(
            {name: lookup.select(name).scalar() for name in lookup.columns}
        )
    lookup = materialize(lookup)
    key_aliases = {key: f"_lookup_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    if can_broadcast(lookup, limit_factor):
        lookup = F.broadcast(lookup)
    elif salt_by is not None:
        key = F.struct(
            *(F.col(name).try_cast(rows.schema[name].dataType) for name in on)
        )
        salt, lookup_salts = build_salt_columns(rows, key, key, salt_by)
        lookup = lookup.withColumn("_salt", lookup_salts)
        conditions.append(salt == F.col("_salt"))
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, "left").drop(
        *key_aliases.values(), "_salt"
    )


def build_salt_columns(
    rows: DataFrame, key: Column, lookup_key: Column, salt_by: Column
) -> tuple[Column, Column]:
    """Return the left side's salt column and a generator that replicates skewed lookup keys across all salts.

    ``key`` and ``lookup_key`` must have the same type. Null is treated as a regular key.
    """
    num_salts = _get_num_salts(rows)
    skewed_hashes = find_skewed_keys(rows.select(F.xxhash64(key).alias("key")), "key")
    return _salt(
        F.xxhash64(key).isin(skewed_hashes), salt_by, num_salts
    ), _explode_salts(F.xxhash64(lookup_key).isin(skewed_hashes), num_salts)


def find_skewed_keys(rows: DataFrame, key: str) -> list:
    """Return the keys frequent enough to need salting. Their count is roughly bounded by the number of salts."""
    counts = (
        sample_column(rows, key, _SAMPLES_PER_SALT * _get_num_salts(rows))
        .groupBy(key)
        .count()
    )
    return [
        value
        for value, _ in counts.filter(F.col("count") >= _SAMPLES_PER_SALT).collect()
    ]


def join_salted(
    rows: DataFrame, lookup: DataFrame, on: str, skewed_keys: Sequence, salt_by: Column
) -> DataFrame:
    """Left join a lookup table of any size on a salted key. Null keys never match.

    Rows with a skewed or null key are salted by ``salt_by``. Only the lookup rows for ``skewed_keys`` are
    replicated across the salts.
    """
    num_salts = _get_num_salts(rows)
    is_skewed = F.col(on).isin(list(skewed_keys))
    salt = _salt(F.col(on).isNull() | is_skewed, salt_by, num_salts)
    lookup_salts = _explode_salts(is_skewed, num_salts)
    joined = rows.withColumn("_salt", salt).join(
        lookup.withColumn("_salt", lookup_salts), [on, "_salt"], "left"
    )
    return joined.drop("_salt")


def _salt(is_skewed: Column, salt_by: Column, num_salts: int) -> Column:
    return F.when(is_skewed, F.pmod(F.hash(salt_by), F.lit(num_salts))).otherwise(0)


def _explode_salts(is_skewed: Column, num_salts: int) -> Column:
    return F.explode(
        F.sequence(F.lit(0), F.when(is_skewed, num_salts - 1).otherwise(0))
    )


def _get_num_salts(rows: DataFrame) -> int:
    return min(get_num_slices(rows.sparkSession), _MAX_SALTS)


def _estimate_column_bytes(name: str, kind: str) -> Column:
    if kind.startswith(("array", "map", "struct")):
        return 8 + 4 * F.coalesce(
            F.octet_length(F.to_json(name)).cast("long"), F.lit(0)
        )
    return (
        8 + F.coalesce(F.octet_length(name), F.lit(0))
        if kind in ("string", "binary")
        else F.lit(8)
    )
