"""Many-to-many joins that stay balanced under key skew.

Adaptive query execution splits partitions by input size, which is a poor predictor of join output
size. These joins instead sample the input to estimate which keys have over ``TILE_ROWS`` rows.
Each skewed key is salted into buckets of about that size, and each pair of buckets, a *tile*, is
joined independently. The estimate only affects the bucket count: each match appears exactly once.

Join keys must be integers, and the rows on each side must be distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemarts.sources.scratch import materialize_and_count

TILE_ROWS = 2048
BROADCAST_ROWS = 1_000_000
# When per-key row counts are known, keys above this threshold are hot for ``skew_lookup_join``.
HOT_KEY_ROWS = 500_000

# Expected number of sampled rows per full tile. Sets the sampling rate for estimating key sizes.
_SAMPLED_PER_TILE = 32
# Isolate a key's dominant owner once its self-pairs would exceed this fraction of a tile.
_OWN_PAIRS_SHARE = 1 / 16


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``count`` is at most ``BROADCAST_ROWS``."""
    return F.broadcast(rows) if count <= BROADCAST_ROWS else rows


def skew_lookup_join(
    rows: DataFrame, table: DataFrame, key: str | list[str], is_hot: Column | str
) -> DataFrame:
    """Inner join with a materialized lookup table that has one row per key.

    ``is_hot`` selects the table's hot keys. Their entries are broadcast, if few enough, so the
    matching rows stay spread across partitions.
    """
    hot_df = table.filter(is_hot)
    if not (hot_count := hot_df.count()):
        return rows.join(table, key)
    hot_df = broadcast_if_small(hot_df, hot_count)
    return rows.join(hot_df, key).union(
        rows.join(hot_df, key, "left_anti").join(table, key)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hash_repartition(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition across all shuffle partitions, for use before a step with high fan-out."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


def with_salt(rows: DataFrame, *hash_cols: str) -> DataFrame:
    """Add the ``salt`` column used for sampling and tiling, unless it already exists.

    The salt is a hash of ``hash_cols`` (all columns by default), so partitioning is deterministic
    across task retries. Salt rows before exploding them so that sampling runs before the explode.
    """
    if "salt" in rows.columns:
        return rows
    return rows.selectExpr("*", f"xxhash64({', '.join(hash_cols) or '*'}) AS salt")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    owners: tuple[str, str] | None = None,
) -> DataFrame:
    """Inner join two DataFrames whose only common columns are the join keys. Both are read twice.

    If ``owners`` names a column on each side, only rows with different owners match. Tiles that
    would contain only a key's dominant owner are then skipped, so a single account that dominates
    a key adds linear rather than quadratic work.
    """
    left, right = with_salt(left), with_salt(right)
    left_owner, right_owner = owners or (None, None)
    tile_plan = _materialize_if_nonempty(_plan_tiles(left, right, on, owners))
    if tile_plan is not None:
        left = _replicate_to_tiles(left, tile_plan, on, left_owner, "left", "right")
        right = _replicate_to_tiles(right, tile_plan, on, right_owner, "right", "left")
        on = [*on, "left_part", "right_part"]
    joined = _merge_join(
        _partition_by_key_hash(left, on), _partition_by_key_hash(right, on), on
    ).drop("left_part", "right_part")
    return joined.filter(f"{left_owner} <> {right_owner}") if owners else joined


def tiled_self_join(rows: DataFrame, on: list[str], owner_col: str) -> DataFrame:
    """Join each row to the rows with the same key and a lower ``owner_col``.

    The matched row's columns get the prefix ``other_``. Both sides of a tile contain the same rows,
    so the input is shuffled only once.
    """
    value_cols = [name for name in rows.columns if name not in (*on, "salt")]
    rows, pair_condition = with_salt(rows), f"{owner_col} > other_{owner_col}"
    bucket_counts = (
        _sample(rows).groupBy(on).agg(F.expr(f"{_parts('count(*)')} AS parts"))
    )
    tile_plan = _materialize_if_nonempty(bucket_counts.filter("parts > 1"))
    if tile_plan is not None:
        rows = (
            rows.join(tile_plan, on, "left")
            .fillna({"parts": 1})
            .selectExpr(
                "*",
                "pmod(salt, parts) AS own",
                "explode(sequence(0, parts - 1)) AS mate",
            )
            .selectExpr(
                *rows.columns,
                "least(own, mate) * parts + greatest(own, mate) AS tile",
                "int(sign(own - mate)) AS half",
            )
        )
        on, value_cols = [*on, "tile"], [*value_cols, "half"]
        pair_condition += " AND half + other_half = 0"
    rows = _partition_by_key_hash(rows, on)
    other_rows = rows.withColumnsRenamed({name: f"other_{name}" for name in value_cols})
    return (
        _merge_join(rows, other_rows, on)
        .filter(pair_condition)
        .drop("tile", "half", "other_half")
    )


def _partition_by_key_hash(rows: DataFrame, on: list[str]) -> DataFrame:
    hashed = rows.drop("salt").selectExpr("*", f"xxhash64({', '.join(on)}) AS key_hash")
    return hash_repartition(hashed, "key_hash")


def _merge_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Sort-merge join on the hash of the keys, since Spark can radix sort a single numeric column.

    The keys are then compared with XOR, because a plain equality would add them to the sort keys.
    The hint prevents a broadcast, because size estimates don't account for exploded inputs.
    """
    key_aliases = {key: f"twin_{key}" for key in on}
    return (
        left.hint("merge")
        .join(right.withColumnsRenamed(key_aliases), "key_hash")
        .filter(
            " AND ".join(f"({key} ^ {alias}) = 0" for key, alias in key_aliases.items())
        )
        .drop("key_hash", *key_aliases.values())
    )


def _sampled_per_tile() -> int:
    return min(_SAMPLED_PER_TILE, TILE_ROWS)


def _sample(rows: DataFrame) -> DataFrame:
    return rows.filter(
        f"shiftrightunsigned(salt, 32) < {2**32 * _sampled_per_tile() // TILE_ROWS}"
    )


def _parts(sample_count_expr: str) -> str:
    # Use at least one bucket: a side with no sampled rows may still have data.
    return f"int(greatest(ceil(({sample_count_expr}) / {_sampled_per_tile()}), 1))"


def _materialize_if_nonempty(tile_plan: DataFrame) -> DataFrame | None:
    return (
        None
        if tile_plan.isEmpty()
        else broadcast_if_small(*materialize_and_count(tile_plan))
    )


def _plan_tiles(
    left: DataFrame, right: DataFrame, on: list[str], owners: tuple[str, str] | None
) -> DataFrame:
    """Compute the number of salt buckets on each side for every skewed key.

    With ``owners``, also find the key's dominant owner and count its buckets separately.
    """
    left_owner, right_owner = owners or ("0", "0")
    left_sample = _sample(left).selectExpr(
        *on, f"{left_owner} AS holder", "1 AS lefts", "0 AS rights"
    )
    sample = left_sample.union(_sample(right).selectExpr(*on, right_owner, "0", "1"))
    count_aggs = [F.expr("sum(lefts) AS lefts"), F.expr("sum(rights) AS rights")]
    is_skewed = f"greatest(lefts, rights) > {_sampled_per_tile()}"
    if owners:
        dominant_owner = F.expr(
            "max(struct(double(lefts) * rights AS pairs, holder, lefts, rights)) AS main"
        )
        key_stats = (
            sample.groupBy(*on, "holder")
            .agg(*count_aggs)
            .groupBy(on)
            .agg(*count_aggs, dominant_owner)
        )
        is_skewed += f" OR main.pairs > {_OWN_PAIRS_SHARE * _sampled_per_tile() ** 2}D"
        tiling_fields = f"""
            {_parts("lefts - main.lefts")} AS left_rest, {_parts("main.lefts")} AS left_main,
            {_parts("rights - main.rights")} AS right_rest, {_parts("main.rights")} AS right_main,
            main.holder AS main_owner
        """
    else:
        key_stats = sample.groupBy(on).agg(*count_aggs)
        tiling_fields = (
            f"{_parts('lefts')} AS left_rest, {_parts('rights')} AS right_rest"
        )
    return key_stats.filter(is_skewed).selectExpr(
        *on, f"struct({tiling_fields}) AS tiling"
    )


def _replicate_to_tiles(
    rows: DataFrame,
    tile_plan: DataFrame,
    on: list[str],
    owner_col: str | None,
    side: str,
    other_side: str,
) -> DataFrame:
    """Assign each row a salt bucket on its side and replicate it across the other side's buckets.

    The dominant owner's buckets have negative ids.
    """
    own_bucket = f"pmod(salt, coalesce(tiling.{side}_rest, 1))"
    first_bucket = "0"
    if owner_col:
        is_dominant = f"{owner_col} = tiling.main_owner"
        own_bucket = (
            f"IF({is_dominant}, -1 - pmod(salt, tiling.{side}_main), {own_bucket})"
        )
        first_bucket = f"IF({is_dominant}, 0, -coalesce(tiling.{other_side}_main, 0))"
    return rows.join(tile_plan, on, "left").selectExpr(
        *rows.columns,
        f"int({own_bucket}) AS {side}_part",
        f"explode(sequence({first_bucket}, coalesce(tiling.{other_side}_rest, 1) - 1)) AS {other_side}_part",
    )
