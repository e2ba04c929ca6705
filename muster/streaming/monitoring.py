"""Streaming validation and data quality metrics for incoming rows.

Late rows are never dropped, and a duplicate may arrive at any time after the original, so no
watermark could bound the state of a streaming deduplication. Seen keys are stored in tables
instead, where they are compact and where duplicates of a hot key collapse before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, when

from muster.operators.merge import union_by_name
from muster.operators.seen_keys import (
    bitmap_cardinality,
    build_key_bitmaps,
    subtract_seen_keys,
)
from muster.plans.batches.rows import (
    is_complete,
    drop_redelivered_rows,
    filter_from_min_seq,
)
from muster.plans.cleaning.validation import (
    ACCEPTED,
    select_accepted,
    classify_hires,
    select_rejected,
)
from muster.plans.quality.foreign_keys import find_orphans
from muster.schemas import HIRE_COLUMNS
from muster.sources.inputs import input_path, stream_input
from muster.store.tables import read_tables, open_working_store
from muster.store.versions import Store, Transaction
from muster.streaming.feeds import drain, run_cycle, sink_path

ACCEPTED_HIRES = "accepted_hires"
QUARANTINED_HIRES = "quarantined_hires"
ORPHAN_ALERTS = "orphan_alerts"
DAILY_ARRIVALS = "daily_arrivals"
COUNTED_ARRIVALS = "counted_arrivals"

QUALITY_FLAGS = ("incomplete", "backdated", "postdated")
BACKDATED_AFTER_DAYS = 30


def validate_landed_hires(store: Store, landing: str) -> list[DataFrame]:
    """Route new staged rows to a typed table or a quarantine table, and return both tables."""
    classified_df = classify_hires(stream_input(store.spark, landing, "staged_hires"))
    streams = {
        ACCEPTED_HIRES: select_accepted(classified_df, "row_no"),
        QUARANTINED_HIRES: select_rejected(classified_df, "row_no", "file_id"),
    }
    drain(store, streams)
    return [
        store.spark.read.schema(df.schema).parquet(sink_path(store, name))
        for name, df in streams.items()
    ]


def alert_on_landed_orphans(store: Store, landing: str) -> DataFrame:
    """Append an alert for each new hire with an unknown department or job; return all alerts."""
    batches_df = stream_input(store.spark, landing, "hire_batches").filter(
        is_complete()
    )
    keys_df = batches_df.select("seq", "batch_id", "id", "department_id", "job_id")
    orphans = find_orphans(read_tables(store.snapshot()), keys_df)
    with store.transaction() as transaction:
        transaction.create(ORPHAN_ALERTS, orphans.schema)
    run_cycle(store, ORPHAN_ALERTS, orphans, _append_alerts)
    return store.snapshot().read(ORPHAN_ALERTS)


def count_landed_rows(store: Store, landing: str) -> DataFrame:
    """Add new batch rows to the stored counts per arrival date, and return the updated counts."""
    received_at = col("received_at")
    hired_at = col("hire_datetime")
    quality_flag = (
        when(~is_complete(), "incomplete")
        .when(
            received_at - hired_at > make_dt_interval(lit(BACKDATED_AFTER_DAYS)),
            "backdated",
        )
        .when(hired_at > received_at, "postdated")
    )
    arrivals = stream_input(store.spark, landing, "hire_batches").select(
        "seq",
        received_at.cast("date").alias("received_date"),
        quality_flag.alias("fault"),
    )
    with store.transaction() as transaction:
        transaction.create(
            DAILY_ARRIVALS, _count_by_day(build_key_bitmaps(arrivals, "seq")).schema
        )
    run_cycle(store, DAILY_ARRIVALS, arrivals, _update_daily_arrivals)
    return store.snapshot().read(DAILY_ARRIVALS)


def _append_alerts(transaction: Transaction, orphans: DataFrame) -> None:
    existing_df = filter_from_min_seq(transaction.read(ORPHAN_ALERTS), orphans)
    transaction.append(
        ORPHAN_ALERTS,
        drop_redelivered_rows(orphans).join(existing_df, "seq", "left_anti"),
    )


def _update_daily_arrivals(transaction: Transaction, arrivals: DataFrame) -> None:
    new_bitmaps_df = build_key_bitmaps(arrivals, "seq")
    if COUNTED_ARRIVALS in transaction.tables:
        new_bitmaps_df = subtract_seen_keys(
            new_bitmaps_df, transaction.read(COUNTED_ARRIVALS)
        )
    new_counts_df = _count_by_day(transaction.append(COUNTED_ARRIVALS, new_bitmaps_df))
    by_date = union_by_name([transaction.read(DAILY_ARRIVALS), new_counts_df]).groupBy(
        "received_date"
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("row_count", *QUALITY_FLAGS)]
    transaction.replace(DAILY_ARRIVALS, by_date.agg(*agg_exprs))


def _count_by_day(bitmaps_df: DataFrame) -> DataFrame:
    flag_counts = {
        name: when(col("fault") == name, bitmap_cardinality()).otherwise(0)
        for name in QUALITY_FLAGS
    }
    counts = {"row_count": bitmap_cardinality(), **flag_counts}
    agg_exprs = [F.sum(count).alias(name) for name, count in counts.items()]
    return bitmaps_df.groupBy("received_date").agg(*agg_exprs)


def stream_validate_hires(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Validate landed staged rows and route them to a typed table or a quarantine table.

    Returns the union of both tables: the ``outcome`` of each non-empty row, plus the typed hire
    columns if the outcome is ``accepted``.
    """
    target_store = open_working_store(spark, source, store)
    accepted_df, quarantined_df = validate_landed_hires(
        target_store, input_path(source, "staged_hires")
    )
    return union_by_name(
        [
            accepted_df.select("row_no", lit(ACCEPTED).alias("outcome"), *HIRE_COLUMNS),
            quarantined_df.select("row_no", col("reason").alias("outcome")),
        ]
    )


def stream_orphan_alerts(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Check the foreign keys of landed batch rows, and return all alerts so far.

    A complete row with an unknown department or job raises exactly one alert, even if it is
    redelivered. Correcting the hire later does not retract the alert.
    """
    target_store = open_working_store(spark, source, store)
    return alert_on_landed_orphans(target_store, input_path(source, "hire_batches"))


def stream_daily_arrivals(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Update and return data quality metrics for the batch feed, by arrival date.

    Duplicates are counted once. Complete rows are ``backdated`` if they arrive more than 30 days
    after the hire time, and ``postdated`` if they arrive before it.
    """
    target_store = open_working_store(spark, source, store)
    return count_landed_rows(target_store, input_path(source, "hire_batches"))
