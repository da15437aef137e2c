"""Execute gateway aggregation requests, including nested sub-aggregations.

The whole request is validated before any record is read. Multi-pass requests materialize a
deduplicated projection of the columns they use. Each level then processes only the records in the
buckets selected by its parent level, and sample fields are fetched only for the selected hits.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, NumericType

from ledgerlight.errors import RequestRejectedError
from ledgerlight.functions.columns import ColumnOrName, to_column
from ledgerlight.functions.periods import (
    ALL_TIME,
    MICROSECOND,
    Period,
    bucket_start,
    elapsed_time,
)
from ledgerlight.jobs.requests import (
    Aggregation,
    Samples,
    compile_condition,
    coerce_literals,
    resolve_field,
    resolve_sort_keys,
)
from ledgerlight.operators.buckets import (
    buckets,
    fill_empty_buckets,
    filter_not_null,
    paged_buckets,
    deduplicate_by_key,
)
from ledgerlight.operators.ordering import top_per_group, top_rows, parse_sort_order
from ledgerlight.operators.paging import DEFAULT_CAP, page_size
from ledgerlight.operators.percentiles import exact_percentiles
from ledgerlight.operators.skew import is_broadcastable, lookup_join
from ledgerlight.operators.unions import union_all
from ledgerlight.runtime import written
from ledgerlight.sources.families import EVENT_TIME, RECORD_ID

MAX_BUCKETS = 1000
MAX_DEPTH = 3

METRICS = {
    "count": count,
    "distinct": count_distinct,
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
    "avg": avg,
}


def run_aggregation(
    records: DataFrame,
    aggregation: Aggregation,
    period: Period = ALL_TIME,
    cap: int = DEFAULT_CAP,
) -> DataFrame:
    """Validate and run an :class:`Aggregation`, returning one row per innermost bucket.

    ``period`` is the time range to fill with empty buckets, and ``cap`` limits samples per bucket.
    """
    return _Drilldown(records, period, cap).answer(aggregation)


@dataclass(frozen=True)
class _AggregationLevel:
    """A validated aggregation level, resolved against the staged columns."""

    asked: Aggregation
    prefix: str
    keys: dict[str, Column]
    counts: dict[str, Column]
    metrics: dict[str, Column]
    percentiles: dict[str, dict[str, float]]
    sample_order: list[Column]
    sample_fields: list[Column]
    inner: list[_AggregationLevel]

    @property
    def goes_back_to_records(self) -> bool:
        return bool(self.percentiles or self.sample_fields or self.inner)

    @property
    def columns(self) -> list[str]:
        metric_cols = [*self.counts, *self.metrics, *(self.asked.percentiles or ())]
        sample_cols = ["samples"] if self.sample_fields else []
        return ["position", *self.keys, "doc_count", *metric_cols, *sample_cols]

    @property
    def zeros(self) -> list[str]:
        metrics = (self.asked.metrics or {}).items()
        count_cols = [
            name for name, (function, _) in metrics if function in ("count", "distinct")
        ]
        return ["doc_count", *self.counts, *count_cols]


class _Drilldown:
    def __init__(self, records: DataFrame, period: Period, cap: int) -> None:
        self.records = records
        self.period = period
        self.cap = cap
        self.inputs: list[Column] = []
        self.names: set[str] = set()
        self.once: str | None = RECORD_ID

    def answer(self, aggregation: Aggregation) -> DataFrame:
        level = self._check(aggregation, "", 1)
        df = self.records.select(RECORD_ID, *self.inputs)
        if level.goes_back_to_records:
            df, self.once = written(deduplicate_by_key(df, RECORD_ID)), None
        root_df = df.sparkSession.range(1, numPartitions=1).drop("id")
        return self._descend(level, df, root_df)

    def _check(self, spec: Aggregation, prefix: str, depth: int) -> _AggregationLevel:
        if not isinstance(spec, Aggregation) or not isinstance(
            spec.samples, Samples | None
        ):
            raise RequestRejectedError(
                "Aggregations must come from ledgerlight.jobs.requests, not from code."
            )
        if depth > MAX_DEPTH:
            raise RequestRejectedError(
                f"Buckets cannot be nested more than {MAX_DEPTH} deep."
            )
        percentiles = defaultdict(dict)
        order = []
        fields = []
        for name, (field, fraction) in (spec.percentiles or {}).items():
            percentiles[self._number(field, "percentiles")][name] = float(fraction)
        if spec.samples:
            keys = resolve_sort_keys(self.records, spec.samples.order)
            order = parse_sort_order(
                *(sign + self._staged(path) for sign, path in keys), RECORD_ID
            )
            paths = {
                field: resolve_field(self.records, field)[0]
                for field in spec.samples.fields
            }
            fields = [
                col(path).alias(field.replace(".", "_"))
                for field, path in paths.items()
            ]
        level = _AggregationLevel(
            spec,
            prefix,
            self._keys(spec, depth),
            {name: self._flag(cond) for name, cond in (spec.counts or {}).items()},
            {
                name: self._metric(metric)
                for name, metric in (spec.metrics or {}).items()
            },
            {self._staged(path): fractions for path, fractions in percentiles.items()},
            order,
            fields,
            [
                self._check(child, f"{name}_", depth + 1)
                for name, child in (spec.inner or {}).items()
            ],
        )
        for name in (f"{prefix}{column}".lower() for column in level.columns):
            if name in self.names or not re.fullmatch(r"[a-z]\w*", name):
                raise RequestRejectedError(
                    f"The name {name!r} is not plain, or is used twice."
                )
            self.names.add(name)
        return level

    def _keys(self, spec: Aggregation, depth: int) -> dict[str, Column]:
        operator, field_keys = str(spec.operator), {}
        if spec.field is not None:
            path, data_type = resolve_field(self.records, spec.field)
            value = col(self._staged(path))
            is_array = isinstance(data_type, ArrayType)
            field_keys = {
                "value": explode(array_distinct(value)) if is_array else value
            }
        _check_bucket_limit(int(spec.size))
        if (operator == "top_terms" and field_keys) or (
            operator == "summary" and not field_keys
        ):
            return field_keys
        if operator == "time_histogram" and isinstance(spec.width, timedelta):
            return {
                "bucket": bucket_start(self._staged(EVENT_TIME), spec.width),
                **field_keys,
            }
        if operator == "conditions" and spec.conditions and not field_keys:
            _check_bucket_limit(len(spec.conditions))
            labels = (
                when(self._flag(cond), str(name))
                for name, cond in spec.conditions.items()
            )
            return {"value": explode(array(*labels))}
        if operator == "pages" and spec.keys and not field_keys and depth == 1:
            paths = (resolve_field(self.records, field)[0] for field in spec.keys)
            return {path.replace(".", "_"): col(self._staged(path)) for path in paths}
        raise RequestRejectedError(
            "Ask for top_terms of a field, time_histogram of a width, conditions, summary, "
            "or, as the outermost level, pages of some keys."
        )

    def _staged(self, value: ColumnOrName) -> str:
        self.inputs.append(to_column(value).alias(name := f"_input{len(self.inputs)}"))
        return name

    def _flag(self, condition: object) -> Column:
        return col(self._staged(compile_condition(self.records, condition)))

    def _number(self, field: str, metric_name: str) -> str:
        path, data_type = resolve_field(self.records, field)
        if not isinstance(data_type, NumericType):
            raise RequestRejectedError(
                f"{field} is no number, so it has no {metric_name}."
            )
        return path

    def _metric(self, metric: tuple[str, str]) -> Column:
        match metric:
            case (str() as function, field) if function in METRICS:
                if function in ("sum", "avg"):
                    self._number(field, function)
                return METRICS[function](
                    self._staged(resolve_field(self.records, field)[0])
                )
        raise RequestRejectedError(
            f"A metric is a pair of one of {', '.join(METRICS)} and a field."
        )

    def _descend(
        self, level: _AggregationLevel, df: DataFrame, parents: DataFrame
    ) -> DataFrame:
        """Aggregate a level recursively. In nested levels, ``_parent`` is the parent bucket ID."""
        parent_cols = parents.columns
        keys = [*parents.columns, *level.keys]
        df = filter_not_null(df.withColumns(level.keys), *level.keys)
        result = self._buckets(level, df, parents)
        output_cols = [col(name).alias(level.prefix + name) for name in level.columns]
        if not level.goes_back_to_records:
            return result.select(*parent_cols, *output_cols)

        bucket_id = sum(
            (col(name) * (MAX_BUCKETS + 1) for name in parent_cols), col("position")
        )
        result = buckets_df = written(result.withColumn("_bucket", bucket_id))
        members = df.withColumn("_bucket", lit(1).cast("bigint"))
        if keys:
            lookup_df = buckets_df.select(*keys, "_bucket")
            can_broadcast = is_broadcastable(lookup_df)
            members = lookup_join(
                df, lookup_df, keys, salt_by=[RECORD_ID], broadcast=can_broadcast
            )
        for field, fractions in level.percentiles.items():
            aliased = {f"_{name}": fraction for name, fraction in fractions.items()}
            stats = exact_percentiles(members, ["_bucket"], field, aliased).select(
                "_bucket", *aliased
            )
            result = result.join(stats.toDF("_bucket", *fractions), "_bucket", "left")
        if level.sample_fields:
            result = result.join(self._samples(level, members), "_bucket", "left")
            result = result.withColumn("samples", coalesce("samples", array()))
        result = result.select(*parent_cols, "_bucket", *output_cols)
        if level.inner:
            members = members.drop(*keys).withColumnRenamed("_bucket", "_parent")
            parent_ids = buckets_df.selectExpr("_bucket AS _parent")
            nested = union_all(
                (self._descend(child, members, parent_ids) for child in level.inner),
                True,
            )
            result = result.join(
                nested.withColumnRenamed("_parent", "_bucket"), "_bucket", "left"
            )
        return result.drop("_bucket")

    def _buckets(
        self, level: _AggregationLevel, df: DataFrame, parents: DataFrame
    ) -> DataFrame:
        """Return a level's selected buckets within each parent, ranked by ``position``."""
        spec, parent_cols = level.asked, parents.columns
        agg_kwargs = {
            "once": self.once,
            "counts": level.counts,
            "metrics": level.metrics,
        }
        if spec.operator == "pages":
            after = spec.after and [
                coerce_literals(self.records, field, [value])[0]
                for field, value in zip(spec.keys, spec.after, strict=True)
            ]
            pages = paged_buckets(
                df, list(level.keys), int(spec.size), after, **agg_kwargs
            )
            return pages.filter(col("page") == int(spec.page))

        agg_df = buckets(df, keys := [*parent_cols, *level.keys], **agg_kwargs)
        order = [desc("doc_count"), *level.keys]
        size = MAX_BUCKETS
        required_buckets = None
        if spec.operator == "top_terms":
            size = int(spec.size)
        elif spec.operator == "time_histogram":
            agg_df = self._timeline(level, written(agg_df), parent_cols)
            order = list(level.keys)
        elif spec.operator == "conditions":
            names = lit(list(map(str, spec.conditions)))
            order = [array_position(names, col("value"))]
            required_buckets = parents.withColumn("value", explode(names))
        elif parent_cols:
            required_buckets = parents
        if required_buckets is not None:
            agg_df = required_buckets.join(agg_df, keys, "left").fillna(0, level.zeros)
        return (
            top_per_group(agg_df, parent_cols, order, size)
            if parent_cols
            else top_rows(agg_df, order, size)
        )

    def _timeline(
        self, level: _AggregationLevel, agg_df: DataFrame, parent_cols: list[str]
    ) -> DataFrame:
        """Enforce the bucket limit on a histogram, and fill in empty buckets if requested."""
        width = level.asked.width
        group_cols = [*parent_cols, *level.keys.keys() - {"bucket"}]
        period = None
        n_buckets = count("*")
        if level.asked.empty and self.period.start and self.period.end:
            start, end = self.period.bounds()
            period = Period(start, end + MICROSECOND * self.period.include_end)
            n_buckets = F.max(
                lit(_check_bucket_limit(len(period.bucket_numbers(width))))
            )
        elif level.asked.empty:
            n_buckets = (
                F.round(elapsed_time(F.min("bucket"), F.max("bucket"), width)).cast(
                    "bigint"
                )
                + 1
            )
        by_parent = (
            agg_df.groupBy(*group_cols).agg(n_buckets.alias("n")).groupBy(*parent_cols)
        )
        _check_bucket_limit(
            by_parent.agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0] or 0
        )
        if not level.asked.empty:
            return agg_df
        return fill_empty_buckets(agg_df, width, period, group_cols, level.zeros)

    def _samples(self, level: _AggregationLevel, members: DataFrame) -> DataFrame:
        size = page_size(int(level.asked.samples.size), self.cap)
        ranked = top_per_group(members, ["_bucket"], level.sample_order, size, "_place")
        sample_ids = written(ranked.select(RECORD_ID, "_bucket", "_place"))
        hits = self.records.select(RECORD_ID, struct(*level.sample_fields).alias("hit"))
        hits = lookup_join(
            hits,
            sample_ids,
            [RECORD_ID],
            salt_by=[],
            broadcast=is_broadcastable(sample_ids),
        )
        collected = collect_list(struct("_place", "hit"))
        sorted_hits = array_sort(
            collected, lambda a, b: (a["_place"] - b["_place"]).cast("int")
        )
        by_bucket = hits.dropDuplicates(["_bucket", "_place"]).groupBy("_bucket")
        return by_bucket.agg(sorted_hits["hit"].alias("samples"))


def _check_bucket_limit(n_buckets: int) -> int:
    if n_buckets > MAX_BUCKETS:
        raise RequestRejectedError(
            f"{n_buckets} buckets are more than the {MAX_BUCKETS} allowed."
        )
    return n_buckets
