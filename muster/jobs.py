"""Entry points for all jobs.

Each job takes the session and a ``source`` directory, and returns a DataFrame. Jobs that write, or
that compare inputs with the stored tables, also take a ``store`` location. If it is omitted, they
start from the tables in ``source`` and write to a temporary store in scratch space.
"""

from muster.plans.batches.checks import (
    check_batch_sizes,
    keep_last_in_batch,
    reconcile_batches,
    split_into_batches,
)
from muster.plans.batches.history import (
    department_reassignments,
    hire_version_history,
    report_as_of_month_ends,
)
from muster.plans.batches.live_reports import refresh_quarterly_report
from muster.plans.batches.merging import (
    append_new_batches,
    commit_batches_atomically,
    rewrite_changed_years,
    upsert_change_feed,
    upsert_hire_batches,
)
from muster.plans.cleaning.dates import (
    coerce_timestamps,
    distinct_date_values,
    normalize_date_columns,
    parse_free_form_dates,
    parse_written_dates,
)
from muster.plans.cleaning.profiling import file_quality_summary, profile_staged_columns
from muster.plans.cleaning.validation import (
    accept_hires,
    clean_missing_values,
    quarantine_hires,
    repair_rejected_hires,
)
from muster.plans.loading.dimensions import upsert_dimensions
from muster.plans.loading.export import export_csv_delivery
from muster.plans.loading.records import delivery_dry_run, scan_hire_csv
from muster.plans.loading.type_guessing import legacy_loader_parity
from muster.plans.loading.upload_checks import (
    check_dimension_ids,
    check_upload_files,
    repeated_uploads,
    scan_upload_files,
)
from muster.plans.models.allocation import allocate_orphan_hires
from muster.plans.models.forecast import forecast_quarterly_hires
from muster.plans.models.peer_groups import cluster_departments
from muster.plans.models.sketches import (
    approx_ids_touched,
    approx_reporting_lag,
    frequent_department_jobs,
)
from muster.plans.models.suggestions import suggest_departments
from muster.plans.people.identities import link_hire_identities, similar_hire_pairs
from muster.plans.people.rosters import (
    department_rosters,
    enrich_hires,
    job_rosters,
    sample_hires_for_audit,
)
from muster.plans.quality.census import table_census
from muster.plans.quality.constraints import (
    column_rule_violations,
    dimension_name_clashes,
    duplicate_hire_ids,
)
from muster.plans.quality.foreign_keys import (
    orphan_hires,
    report_coverage,
    resolve_orphans,
)
from muster.plans.reports.above_average import (
    compare_average_rules,
    departments_above_average,
    departments_above_average_by_year,
    departments_above_average_known_job,
    hires_per_department,
    mean_department_hires,
)
from muster.plans.reports.publishing import publish_reports_json, run_offline_reports
from muster.plans.reports.quarterly import (
    hires_by_quarter,
    quarterly_hires,
    quarterly_hires_all_years,
    quarterly_hires_pivot,
    quarterly_hires_with_totals,
    top_jobs_per_department,
)
from muster.plans.reports.trends import quarterly_hiring_growth, unusual_hiring_days
from muster.streaming.monitoring import (
    stream_daily_arrivals,
    stream_orphan_alerts,
    stream_validate_hires,
)

__all__ = sorted(name for name, value in globals().items() if callable(value))
