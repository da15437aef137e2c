"""Identify the root-cause component of a slowdown, as opposed to the callers blocked on it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from ledgerlight.analyses.outages import detect_component_slowdowns, outages
from ledgerlight.analyses.traces import direct_calls
from ledgerlight.functions.periods import MINUTE
from ledgerlight.jobs.findings import Findings, write_findings
from ledgerlight.operators.propagation import with_origins
from ledgerlight.runtime import written


def trace_outages(
    spans: DataFrame,
    out_dir: str,
    width: timedelta = 5 * MINUTE,
    slack: timedelta = 30 * MINUTE,
) -> Findings:
    """Write all ``slowdowns``, the ``calls`` between components, ``origins`` and ``outages``.

    Onset times are estimates, so a callee whose slowdown appears to start up to ``slack`` after
    its caller's can still be treated as the cause.
    """
    steps = {
        "slowdowns": lambda: detect_component_slowdowns(spans, width),
        "calls": lambda: direct_calls(spans),
    }
    findings = write_findings(spans.sparkSession, out_dir, steps)
    attributed = with_origins(
        findings["slowdowns"], findings["calls"], "component", slack
    )
    origins = written(attributed, f"{out_dir}/origins")
    return {
        **findings,
        "origins": origins,
        "outages": written(outages(origins), f"{out_dir}/outages"),
    }
