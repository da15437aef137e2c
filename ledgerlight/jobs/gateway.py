"""Read-only access to stored records, with access control, redaction and audit logging."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerlight.analyses import alerts, catalog
from ledgerlight.errors import RequestRejectedError
from ledgerlight.functions.access_rules import check_pattern, check_read_only
from ledgerlight.functions.periods import ALL_TIME, Duration, Period
from ledgerlight.jobs.drilldown import run_aggregation
from ledgerlight.jobs.requests import (
    NEWEST_FIRST,
    Aggregation,
    Condition,
    compile_condition,
    resolve_field,
    resolve_sort_keys,
)
from ledgerlight.operators.buckets import buckets
from ledgerlight.operators.paging import DEFAULT_CAP, first_page
from ledgerlight.operators.relevance import with_relevance
from ledgerlight.redaction.entities import Detector
from ledgerlight.redaction.records import redact_records
from ledgerlight.runtime import checkpoint_df, repartition_if_needed
from ledgerlight.sources.audit_log import append_audit_log
from ledgerlight.sources.families import EVENT_TIME, RECORD_ID
from ledgerlight.sources.layouts import ExportLayout, Layout
from ledgerlight.sources.tables import read_table, unreadable_files_reported

_EMPTY_RESPONSE_METRICS_SQL = """
    SELECT 0 AS reply_bytes, 0 AS redaction_count, array()::array<string> AS redacted_types"""


@dataclass(frozen=True)
class Gateway:
    """Read-only entry point for callers who must not see PII.

    Every call is validated against the access rules, its response is redacted, and one entry is
    appended to the log at ``audit_path``, even if the call is rejected or fails. Responses are
    materialized before being returned, so the entry describes exactly what the caller receives.
    Cluster, index and field names and rule IDs are never redacted.

    ``allow`` lists the index globs that may be read, and ``cap`` limits the hits per search. A
    ``detector`` enables the second redaction stage. ``layout`` defines the storage layout of
    ``data_dir``. Conditions and aggregations are defined in :mod:`ledgerlight.jobs.requests`.
    """

    spark: SparkSession
    data_dir: str
    audit_path: str
    allow: Sequence[str] = ()
    cap: int = DEFAULT_CAP
    redact: bool = True
    detector: Detector | None = None
    audit: bool = True
    layout: Layout = ExportLayout()

    def search(
        self,
        index: str,
        where: Condition | None = None,
        size: int = 10,
        time_range: Duration | Period = ALL_TIME,
        now: datetime | None = None,
        order: Sequence[str] | None = None,
        fields: Sequence[str] | None = None,
        aggregations: Mapping[str, Aggregation] | None = None,
        text: Condition | None = None,
    ) -> DataFrame:
        """Return a page of matching records, newest first by default, and their exact ``total``.

        ``time_range`` is a period, or a duration ending at ``now``. ``fields`` are dotted paths,
        returned with dots replaced by underscores. If omitted, full records are returned.

        ``text`` is a full-text ``words`` condition. Unless ``order`` is given, its hits are sorted
        by relevance (``_score``). Scoring uses all records in the indices matching the pattern,
        so neither the filter nor the time range affects a score.

        ``aggregations`` run on all matches and append their buckets as rows, with ``value`` cast
        to string. The ``part`` column then holds the aggregation's name, or ``hit``.
        """

        def get_hits(matches: DataFrame) -> DataFrame:
            is_ranked = text is not None and order is None
            if is_ranked:
                matches, sort_order = self._scored(matches, index, text), ["-_rank"]
            else:
                keys = resolve_sort_keys(
                    matches, NEWEST_FIRST if order is None else order
                )
                sort_order = [sign + path for sign, path in keys]
            page = first_page(matches, [RECORD_ID], sort_order, int(size), self.cap)
            if fields is None:
                return page.drop(RECORD_ID, EVENT_TIME, "_rank")
            columns = [
                col(resolve_field(matches, f)[0]).alias(f.replace(".", "_"))
                for f in fields
            ]
            return page.select("position", *columns, *["_score"] * is_ranked, "total")

        def build_response(matches: DataFrame, period: Period) -> DataFrame:
            if text is not None:
                matches = matches.filter(compile_condition(matches, text))
            if not aggregations:
                return get_hits(matches)
            response = (
                get_hits(matches).select(lit("hit").alias("part"), "*").drop("total")
            )
            for name, aggregation in aggregations.items():
                agg_df = run_aggregation(matches, aggregation, period, self.cap)
                if aggregation.field is not None:
                    agg_df = agg_df.withColumn("value", col("value").cast("string"))
                agg_df = agg_df.withColumn("part", lit(str(name)))
                response = response.unionByName(agg_df, allowMissingColumns=True)
            return _with_total(response, matches)

        options = {"text": text, "size": size, "order": order, "fields": fields}
        return self._query(
            index,
            where,
            time_range,
            now,
            build_response,
            {**options, "aggregations": aggregations},
        )

    def aggregate(
        self, index: str, field: str, where: Condition | None = None, **options: Any
    ) -> DataFrame:
        """Return a field's most frequent values, using :meth:`analyze` with ``top_terms``."""
        return self.analyze(index, "top_terms", where, field=field, **options)

    def analyze(
        self,
        index: str,
        operator: str,
        where: Condition | None = None,
        time_range: Duration | Period = ALL_TIME,
        now: datetime | None = None,
        **options: Any,
    ) -> DataFrame:
        """Run one :class:`Aggregation` and return its buckets with the ``total`` match count.

        Grouping precedes redaction, so distinct values with the same mask stay in separate buckets.
        """

        def build_response(matches: DataFrame, period: Period) -> DataFrame:
            aggregation = Aggregation(operator, **options)
            result = run_aggregation(matches, aggregation, period, self.cap)
            if aggregation.field is not None:
                path, _ = resolve_field(matches, aggregation.field)
                result = result.withColumnRenamed("value", path.rpartition(".")[2])
            return _with_total(result, matches)

        request = {"operator": operator, **options}
        return self._query(index, where, time_range, now, build_response, request)

    def discover(
        self, pattern: str = "*", include_hidden: bool = False, max_indices: int = 50
    ) -> DataFrame:
        """Return each cluster's largest allowed indices, with their ``fields``."""
        arguments = {
            "pattern": pattern,
            "include_hidden": include_hidden,
            "max_indices": max_indices,
        }

        def list_indices() -> DataFrame:
            check_pattern(pattern)
            entries = self._table("index_catalog")
            largest = catalog.get_largest_indices(
                entries, allow=self.allow, **arguments
            )
            return catalog.attach_fields(repartition_if_needed(largest))

        return self._call("discover", arguments, list_indices, personal=[])

    def alert_status(
        self,
        severity: str | None = None,
        rule_type: str | None = None,
        status: str | None = None,
        page_size: int = 20,
    ) -> DataFrame:
        """Return a page of each space's alerting rules; see :func:`alerts.get_rule_status`."""
        arguments = {
            "severity": severity,
            "rule_type": rule_type,
            "status": status,
            "page_size": page_size,
        }

        def list_rules() -> DataFrame:
            return alerts.get_rule_status(self._table("alert_rules"), **arguments)

        free_text_cols = ["name", "tags", "last_execution_status_reason"]
        return self._call(
            "alert_status", arguments, list_rules, personal=free_text_cols
        )

    def cluster_health(self, level: str = "cluster") -> DataFrame:
        """Return each cluster's health at the ``cluster``, ``indices`` or ``shards`` level."""

        def build_report() -> DataFrame:
            catalog.get_level_key_columns(level)
            return catalog.health(self._table("shard_states"), level)

        return self._call("cluster_health", {"level": level}, build_report, personal=[])

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _scored(self, matches: DataFrame, index: str, text: Condition) -> DataFrame:
        if text.test != "words":
            raise RequestRejectedError("Only a search for words has a relevance.")
        corpus = self.layout.read(self.spark, self.data_dir, index, ALL_TIME)
        path, _ = resolve_field(matches, text.field)
        scored = with_relevance(
            matches, corpus, path, text.arguments[0], once=RECORD_ID
        )
        return scored.withColumn("_rank", F.round("_score", 9))

    def _query(
        self,
        index: str,
        where: Condition | None,
        time_range: Duration | Period,
        now: datetime | None,
        build_response: Callable[[DataFrame, Period], DataFrame],
        request: Mapping[str, Any],
    ) -> DataFrame:
        """Validate a request, read the matching records and pass them to ``build_response``."""
        now = now or datetime.now(timezone.utc)
        request = {"where": where, **request}

        def run_query() -> DataFrame:
            check_read_only(_serialize_arguments(request))
            check_pattern(index, self.allow)
            period = (
                time_range
                if isinstance(time_range, Period)
                else Period.last(time_range, now)
            )
            records = self.layout.read(self.spark, self.data_dir, index, period)
            matches = (
                records
                if where is None
                else records.filter(compile_condition(records, where))
            )
            return build_response(matches, period)

        arguments = {"index": index, "time_range": time_range, "now": now, **request}
        return self._call("search", arguments, run_query)

    def _call(
        self,
        tool: str,
        arguments: Mapping[str, Any],
        handler: Callable[[], DataFrame],
        personal: Sequence[str] | None = None,
    ) -> DataFrame:
        """Run ``handler``, redact the ``personal`` columns (all by default) and log the call."""
        started_at = datetime.now(timezone.utc)
        timer_start = time.monotonic()

        def log_call(metrics: DataFrame, error: str | None = None) -> None:
            audit_cols = {
                "call_id": lit(None).cast("bigint"),
                "ts": lit(started_at),
                "tool": lit(tool),
                "arguments": lit(_serialize_arguments(arguments)),
                "execution_time_ms": lit(int((time.monotonic() - timer_start) * 1000)),
                "succeeded": lit(error is None),
                "error_message": lit(error).cast("string"),
            }
            append_audit_log(
                metrics.withColumns(audit_cols), self.audit_path, self.audit
            )

        try:
            with unreadable_files_reported():
                response = redact_records(
                    handler(), personal if self.redact else [], self.detector
                )
                checkpointed = checkpoint_df(response)
        except Exception as error:
            log_call(self.spark.sql(_EMPTY_RESPONSE_METRICS_SQL), str(error))
            raise
        log_call(_compute_response_metrics(checkpointed))
        return checkpointed


def _with_total(response: DataFrame, matches: DataFrame) -> DataFrame:
    return response.withColumn("total", buckets(matches, once=RECORD_ID).scalar())


def _compute_response_metrics(response: DataFrame) -> DataFrame:
    count_col, types_col = response.columns[-2:]
    return response.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0) AS reply_bytes",
        f"coalesce(sum({count_col}), 0) AS redaction_count",
        f"sort_array(array_distinct(flatten(collect_set({types_col})))) AS redacted_types",
    )


def _serialize_arguments(arguments: Mapping[str, Any]) -> str:
    return json.dumps(arguments, default=str, ensure_ascii=False, skipkeys=True)
