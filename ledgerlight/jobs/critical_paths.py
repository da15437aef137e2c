"""Critical path analysis for distributed traces."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlight.analyses import traces
from ledgerlight.jobs.findings import Findings
from ledgerlight.runtime import written


def analyze_critical_paths(spans_df: DataFrame, out_dir: str) -> Findings:
    """Write the critical path ``spans`` and the ``dependencies`` ranked by critical path time."""
    critical_df = written(traces.find_critical_path_spans(spans_df), f"{out_dir}/spans")
    ranked_df = written(
        traces.rank_critical_dependencies(critical_df), f"{out_dir}/dependencies"
    )
    return {"spans": critical_df, "dependencies": ranked_df}
