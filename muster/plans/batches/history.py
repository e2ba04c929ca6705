"""Version history (SCD Type 2) of the hires that upserts overwrite.

A hire's versions come from its batch rows and from baseline rows read from the store. A baseline
row is ordered after the last batch row merged for its id, so the history is the same whether it is
built before or after a merge. The store retains every version it has seen, so a later feed extends
the history, and a late-arriving row is inserted at its position in the sequence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    trunc,
    when,
    zeroifnull,
)

from muster.functions.timestamps import in_year
from muster.operators.merge import keep_first, keep_last, union_by_name
from muster.operators.ordering import SkewAwareWindow, find_hot_keys
from muster.plans.batches.rows import MERGED_ROWS, is_complete, drop_redelivered_rows
from muster.plans.reports.above_average import join_department_names
from muster.schemas import HIRE_COLUMNS, HIRE_VALUE_COLUMNS, REPORT_YEAR
from muster.sources.inputs import read_input
from muster.store.tables import read_current_hires, read_tables, open_working_store
from muster.store.versions import Snapshot, Store

HIRE_HISTORY = "hire_history"
SENT_ROWS = "hire_history_sent_rows"

# Sort key of a version: its seq and, for a baseline row, the number of the run that captured it.
_ORDER_COLUMNS = ("seq", "found_in")


def accumulate_sent_rows(snapshot: Snapshot, batches: DataFrame) -> DataFrame:
    """Union the given batch rows with those ingested by previous history runs."""
    if SENT_ROWS not in snapshot.tables:
        return batches
    return union_by_name([batches, snapshot.read(SENT_ROWS)])


def collect_baseline_rows(snapshot: Snapshot) -> DataFrame:
    """Return the stored hires and the baseline rows of previous runs, with their sort keys."""
    hires = read_current_hires(snapshot)
    if MERGED_ROWS in snapshot.tables:
        max_merged_seqs = (
            snapshot.read(MERGED_ROWS).groupBy("id").agg(F.max("seq").alias("seq"))
        )
        hires = hires.drop("seq").join(max_merged_seqs, "id", "left")
    baselines = [hires.withColumn("found_in", lit(1).cast("bigint"))]
    if HIRE_HISTORY in snapshot.tables:
        previous_baseline = snapshot.read(HIRE_HISTORY).filter(isnotnull("found_in"))
        next_run = zeroifnull(previous_baseline.agg(F.max("found_in")).scalar()) + 1
        baselines = [hires.withColumn("found_in", next_run), previous_baseline]
    return union_by_name(df.select(*HIRE_COLUMNS, *_ORDER_COLUMNS) for df in baselines)


def build_version_history(baseline: DataFrame, batches: DataFrame) -> DataFrame:
    """Return one row per change to each hire, with its version number and validity interval."""
    id_window, versions = _build_ordered_versions(
        baseline, batches, HIRE_VALUE_COLUMNS, "received_at"
    )
    values = struct(*HIRE_VALUE_COLUMNS)
    versions = id_window.previous(versions, "before", values).filter(
        ~values.eqNullSafe(col("before"))
    )
    versions = id_window.sum_before(versions.drop("before"), "earlier", lit(1))
    versions = id_window.following(versions, "next", struct("received_at"))
    return versions.select(
        *HIRE_COLUMNS,
        (col("earlier") + 1).alias("version"),
        col("received_at").alias("valid_from"),
        col("next.received_at").alias("valid_to"),
        isnull("next").alias("is_current"),
        *_ORDER_COLUMNS,
    )


def count_department_moves(baseline: DataFrame, batches: DataFrame) -> DataFrame:
    """Count the ``moves`` and distinct ``hires`` for each (from, to) pair of departments."""
    id_window, versions = _build_ordered_versions(baseline, batches, ["department_id"])
    transitions = id_window.previous(
        versions, "from_department_id", col("department_id")
    )
    return (
        transitions.filter(col("from_department_id") != col("department_id"))
        .groupBy("from_department_id", col("department_id").alias("to_department_id"))
        .agg(count("*").alias("moves"), count_distinct("id").alias("hires"))
    )


def _build_ordered_versions(
    baseline: DataFrame,
    batches: DataFrame,
    value_columns: Sequence[str],
    *batch_columns: str
) -> tuple[SkewAwareWindow, DataFrame]:
    """Return a per-id window ordered by ``place``, and the baseline and complete batch rows."""
    batch_rows = batches.filter(is_complete()).select(
        "id", "seq", *value_columns, *batch_columns
    )
    versions = union_by_name(
        [
            drop_redelivered_rows(batch_rows),
            baseline.select("id", *value_columns, *_ORDER_COLUMNS),
        ]
    )
    id_window = SkewAwareWindow("id", "place", find_hot_keys(batches, "id"))
    return id_window, id_window.arrange(
        versions.withColumn("place", struct(*_ORDER_COLUMNS))
    )


def month_end_counts(hires: DataFrame, batches: DataFrame, year: int) -> DataFrame:
    """Count a year's hires per ``department_id`` as of the end of each month that received rows.

    To avoid rebuilding the table for each month, a correction becomes -1 for the old department and
    +1 for the new one in the month it arrived. A running total then gives all months in one pass.
    """
    month = trunc(col("received_at").cast("date"), "month")
    department_window = Window.partitionBy("department_id").orderBy("month")
    totals = _monthly_deltas(hires, batches.withColumn("month", month), year).select(
        "department_id",
        "month",
        lead("month").over(department_window).alias("until"),
        F.sum("gain").over(department_window).alias("hired"),
        batches.agg(collect_set(month)).scalar().alias("months"),
    )
    as_of = col("as_of_month")
    return (
        totals.filter(col("hired") > 0)
        .withColumn("as_of_month", explode("months"))
        .filter(isnull("month") | (as_of >= col("month")))
        .filter(isnull("until") | (as_of < col("until")))
        .select("department_id", "as_of_month", "hired")
    )


def _monthly_deltas(hires: DataFrame, batches: DataFrame, year: int) -> DataFrame:
    """Compute the net ``gain`` per department and ``month``. Stored hires have a null month."""
    department_in_year = when(
        in_year(col("hire_datetime"), year), col("department_id")
    ).alias("now")
    batch_rows = batches.filter(is_complete()).select(
        "id", "month", "seq", department_in_year
    )
    stored = hires.select("id", "seq", department_in_year).dropna(
        "all", subset=["seq", "now"]
    )
    # Deduplicate to one row per id and month, so window partitions stay small even for hot keys.
    monthly = union_by_name([keep_last(batch_rows, ["id", "month"], "seq"), stored])
    prior_months = (
        Window.partitionBy("id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    effective_rows = monthly.withColumn(
        "before", F.max(struct("seq", "now")).over(prior_months)
    ).filter(isnull("before.seq") | (col("seq") > col("before.seq")))
    increment = struct(col("now").alias("department_id"), lit(1).alias("gain"))
    decrement = struct(col("before.now").alias("department_id"), lit(-1).alias("gain"))
    deltas = effective_rows.select("month", inline(array(increment, decrement)))
    net_deltas = deltas.groupBy("department_id", "month").agg(
        F.sum("gain").alias("gain")
    )
    return net_deltas.dropna(subset="department_id")


def build_restated_reports(
    snapshot: Snapshot, batches: DataFrame, year: int
) -> DataFrame:
    """Return each known department's month-end hire counts, flagging those above the mean."""
    batch_rows = accumulate_sent_rows(snapshot, batches)
    baseline = collect_baseline_rows(snapshot)
    if HIRE_HISTORY in snapshot.tables:
        baseline = keep_first(baseline, ["id"], "found_in")
    if MERGED_ROWS in snapshot.tables:
        # Exclude hires written by these batch rows; they count from the month the row arrived.
        baseline = baseline.join(
            batch_rows.select("id", "seq"), ["id", "seq"], "left_anti"
        )
    counts = join_department_names(
        read_tables(snapshot), month_end_counts(baseline, batch_rows, year)
    )
    is_above_average = col("hired") > avg("hired").over(
        Window.partitionBy("as_of_month")
    )
    return counts.select(
        "as_of_month",
        "id",
        "department",
        "hired",
        is_above_average.alias("above_average"),
    )


def hire_version_history(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Write each hire's versions to a slowly changing dimension (SCD Type 2) table.

    The stored row, if any, is ``version`` 1. Each later version is valid from its arrival until the
    next one arrives. Consecutive duplicates create no version, but reverting to older values does.
    Batches accumulate across runs. Rows written by a load have no arrival time.
    """
    batches = read_input(spark, source, "hire_batches")
    with open_working_store(spark, source, store).transaction() as transaction:
        transaction.append_missing(SENT_ROWS, batches.filter(is_complete()), ["seq"])
        history = build_version_history(
            collect_baseline_rows(transaction), transaction.read(SENT_ROWS)
        )
        return transaction.replace(HIRE_HISTORY, history).drop(*_ORDER_COLUMNS)


def department_reassignments(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Count department changes between consecutive rows of each id.

    A frequent pair suggests that senders confuse the two departments. ``moves`` counts every change
    and ``hires`` counts the distinct ids involved.
    """
    batches = read_input(spark, source, "hire_batches")
    snapshot = Store(spark, store or source).snapshot()
    return count_department_moves(
        collect_baseline_rows(snapshot), accumulate_sent_rows(snapshot, batches)
    )


def report_as_of_month_ends(
    spark: SparkSession, source: str, store: str | None = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Reconstruct a year's above-average report as of each month end.

    For every month in which batch rows arrived, returns each department's hire count at that point
    and an ``above_average`` flag. This shows how long late data keeps changing a year's figures.
    """
    batches = read_input(spark, source, "hire_batches")
    return build_restated_reports(
        Store(spark, store or source).snapshot(), batches, year
    )
