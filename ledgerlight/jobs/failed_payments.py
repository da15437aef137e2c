"""Job that analyzes a spike in failed payments."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ledgerlight.analyses import failures
from ledgerlight.functions.periods import DAY, Duration, Period
from ledgerlight.jobs.findings import Findings, write_findings
from ledgerlight.operators.fields import require_fields
from ledgerlight.operators.ordering import top_rows, parse_sort_order
from ledgerlight.operators.paging import page_size
from ledgerlight.redaction.records import redact_records
from ledgerlight.runtime import written

REQUIRED_FIELDS = (
    "payment_id",
    "ts",
    "status",
    "payment_type",
    "currency",
    "error_code",
    "sender_country",
    "receiver_country",
    "processing_time_ms",
)


def investigate_failed_payments(
    payments: DataFrame,
    out_dir: str,
    now: datetime,
    time_range: Duration = DAY,
    samples: int = 10,
) -> Findings:
    """Analyze recent payment failures, write the results and return them keyed by name.

    ``summary`` has one row per payment type. ``overview`` counts failures by status and hour,
    and ``concentration`` shows their common attributes. ``samples`` holds the latest failures as
    full, redacted records. ``outcomes`` and ``fields`` compare failed and completed payments, and
    ``course`` shows when and how the failure rate increased.

    Records in the period are deduplicated once and materialized with only the required columns.
    Only ``samples`` and ``fields`` re-read the source, because they need full records.
    """
    require_fields(payments, REQUIRED_FIELDS, "payments")
    period = Period.last(time_range, now)
    recent_df = written(
        payments.filter(period.covers()).select(*REQUIRED_FIELDS).distinct()
    )

    def bind_analysis(analysis: Callable[..., DataFrame]) -> Callable[[], DataFrame]:
        return partial(analysis, recent_df, period, once=None)

    def get_latest_failures() -> DataFrame:
        sort_order = parse_sort_order("-ts", "payment_id")
        top_df = top_rows(
            recent_df.filter(failures.is_failure()), sort_order, page_size(samples)
        )
        failed_df = payments.filter(failures.is_failure() & period.covers())
        full_df = failed_df.join(
            broadcast(top_df.select("position", "payment_id")), "payment_id"
        )
        return redact_records(
            full_df.dropDuplicates(["position"]).select("position", *failed_df.columns)
        )

    return write_findings(
        payments.sparkSession,
        out_dir,
        {
            "summary": bind_analysis(failures.failure_summary),
            "overview": bind_analysis(failures.failure_overview),
            "concentration": bind_analysis(failures.failure_concentration),
            "samples": get_latest_failures,
            "outcomes": bind_analysis(failures.compare_outcomes),
            "fields": lambda: failures.count_field_presence_by_outcome(
                payments, period
            ),
            "course": bind_analysis(failures.failure_course),
        },
    )
