"""Erase inactive users from the event log and the published marts.

Rows where the user is the *actor* (subscriber or sender) are deleted, and messages that others sent
to the user have their recipient set to null. Affected rows are identified from the ID columns
alone. Payloads are read only to rewrite the affected date partitions, whose remaining rows are
copied without a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemarts.functions.columns import PAIR
from zonemarts.ingest.reports import count_per_day
from zonemarts.operators import joins
from zonemarts.operators.key_filter import KeyBloomFilter
from zonemarts.plans import publishing
from zonemarts.sources import files
from zonemarts.sources.event_log import (
    truncate_day_partition,
    repartition_by_day,
    read_log,
    read_log_days,
    overwrite_day_partitions,
)
from zonemarts.sources.literals import create_empty_dataframe
from zonemarts.sources.schemas import LOG_COLUMNS
from zonemarts.sources.scratch import materialize, materialize_and_count

INACTIVE_DAYS = 31

_USERS_SCHEMA = "user_id bigint, mentions bigint"
# Events have no ID, so a row's physical location serves as a unique, skew-free join key.
_ROW_LOCATOR_COLUMNS = ["date", "file", "row_no"]
_USER_COLUMNS = {
    publishing.USER_LOCATIONS: ["user_id"],
    publishing.FRIEND_RECOMMENDATIONS: PAIR,
}


def erase_dormant_users(
    spark: SparkSession,
    run: publishing.MartRun,
    work_path: str,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Erase ``dormant_users`` from the log and republish the run's marts from the remaining events.

    The users' rows are also deleted from the marts of other run dates. Returns ``rows_before``,
    ``rows_after`` and ``masked_rows`` per ``table_name`` and ``date``.

    Dormant users cannot be recomputed from a partially erased log, so the list is checkpointed under
    ``work_path`` until the job completes. A job that finds a pending list resumes from it.
    """
    if run.as_text:
        raise ValueError("users can be erased only from a typed log")
    counts_before = materialize(_row_counts(spark, run, "rows_before"))
    checkpoint_path = f"{work_path}/users_to_erase"
    reader = spark.read.schema(_USERS_SCHEMA)
    if (
        not files.is_complete(spark, checkpoint_path)
        or reader.parquet(checkpoint_path).isEmpty()
    ):
        files.write_folder(
            dormant_users(read_log(spark, run.events_path), inactive_days),
            checkpoint_path,
        )
    users = reader.parquet(checkpoint_path)
    masked_counts = _erase_from_log(users, run.events_path).withColumn(
        "table_name", F.lit("event_log")
    )
    publishing.publish_marts(spark, run)
    _erase_from_other_runs(users, run)
    files.write_folder(create_empty_dataframe(spark, _USERS_SCHEMA), checkpoint_path)
    keys = ["table_name", "date"]
    counts_after = _row_counts(spark, run, "rows_after")
    return (
        counts_before.join(counts_after, keys, "left")
        .join(masked_counts, keys, "left")
        .fillna(0)
    )


def dormant_users(log: DataFrame, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Return previously active users with no activity in the log's last ``inactive_days``.

    ``mentions`` counts the references to each user in the log, in any role.
    """
    if inactive_days < 1:
        raise ValueError("a user must have been silent for at least one day")
    last_day = F.lit(log.agg(F.max("date")).first()[0]).cast("date")
    return (
        _explode_user_mentions(log, "date")
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS mentions"),
            F.expr("max(IF(acts, date, NULL)) AS last_act"),
        )
        .filter(F.datediff(last_day, "last_act") >= inactive_days)
        .drop("last_act")
    )


def _explode_user_mentions(log: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot each event to one row per user ID, with ``acts`` set if that user is the actor."""
    roles = "event.user, true, event.message_from, true, event.message_to, false"
    mentions = log.selectExpr(
        *passthrough_cols, f"stack(3, {roles}) AS (user_id, acts)"
    )
    return mentions.filter("user_id IS NOT NULL")


def _with_row_locator(log: DataFrame) -> DataFrame:
    locator_exprs = [
        "xxhash64(_metadata.file_name) AS file",
        "_metadata.row_index AS row_no",
    ]
    return log.selectExpr("*", *locator_exprs)


def _join_users(df: DataFrame, users: DataFrame) -> DataFrame:
    return joins.skew_lookup_join(
        df, users, "user_id", F.col("mentions") > joins.HOT_KEY_ROWS
    )


def _erase_from_log(users: DataFrame, log_path: str) -> DataFrame:
    """Rewrite the partitions that reference any of the users. Returns ``masked_rows`` per date."""
    spark = users.sparkSession
    bloom_filter = KeyBloomFilter(users.select("user_id"), users.count())
    mentions = _explode_user_mentions(
        _with_row_locator(read_log(spark, log_path)), *_ROW_LOCATOR_COLUMNS
    )
    candidates = bloom_filter.mark(mentions, "user_id", "is_likely").filter("is_likely")
    matches = (
        _join_users(candidates, users)
        .groupBy(_ROW_LOCATOR_COLUMNS)
        .agg(F.expr("bool_or(acts) AS goes"))
    )
    matches, match_count = materialize_and_count(matches)
    affected_days = [day for (day,) in matches.select("date").distinct().collect()]
    if affected_days:
        log = read_log_days(spark, log_path, affected_days)
        daily_counts = count_per_day(stored=log, deleted=matches.filter("goes"))
        days_to_truncate = (
            daily_counts.filter("stored = deleted").select("date").collect()
        )
        cleaned = _apply_erasures(
            log, bloom_filter, joins.broadcast_if_small(matches, match_count)
        )
        overwrite_day_partitions(cleaned, log_path, regroup=False)
        for (day,) in days_to_truncate:
            truncate_day_partition(spark, log_path, day)
    return count_per_day(masked_rows=matches.filter("NOT goes"))


def _apply_erasures(
    log: DataFrame, bloom_filter: KeyBloomFilter, matches: DataFrame
) -> DataFrame:
    """Delete or mask the matched rows and return the log clustered by day.

    Only rows that pass the Bloom filter are shuffled.
    """
    rows = _with_row_locator(log)
    roles = ["user", "message_from", "message_to"]
    for role in roles:
        rows = bloom_filter.mark(rows, f"event.{role}", f"listed_{role}")
    is_candidate = F.expr(" OR ".join(f"listed_{role}" for role in roles))
    masked_recipient = F.expr("IF(goes IS NULL, event.message_to, NULL)")
    cleaned = (
        rows.filter(is_candidate)
        .join(matches, _ROW_LOCATOR_COLUMNS, "left")
        .filter("goes IS NOT TRUE")
        .withColumn("event", F.col("event").withField("message_to", masked_recipient))
    )
    return (
        rows.filter(~is_candidate)
        .select(LOG_COLUMNS)
        .union(repartition_by_day(cleaned))
    )


def _erase_from_other_runs(users: DataFrame, run: publishing.MartRun) -> None:
    """Delete the users' rows from other runs, which can't be rebuilt as their windows aren't stored."""
    spark = users.sparkSession
    for mart, columns in _USER_COLUMNS.items():
        dates = [
            day
            for day in mart.run_dates(spark, run.out_path)
            if day != run.window.last_day
        ]
        if dates:
            rows = mart.read_runs(spark, run.out_path, dates)
            keys = ["run_date", *columns]
            matches = _join_users(
                rows.select(*keys, F.explode(F.array(columns)).alias("user_id")), users
            )
            mart.write_runs(rows.join(matches, keys, "left_anti"), run.out_path, dates)


def _row_counts(
    spark: SparkSession, run: publishing.MartRun, count_col: str
) -> DataFrame:
    log_counts = read_log(spark, run.events_path).groupBy("date").count()
    mart_counts = publishing.published_counts(
        spark, run.out_path, run.window.last_day
    ).drop("position")
    return mart_counts.union(log_counts.selectExpr("'event_log'", "*")).toDF(
        "table_name", "date", count_col
    )
