"""Aggregate a history table to one row per key.

All measures of a table are computed in one aggregation. Spark aggregates map-side before the
shuffle, so even a heavily skewed key sends only one row per task. Distinct counts are first
partitioned by key and value.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from creditloom.functions.numeric import safe_ratio
from creditloom.functions.sqltext import is_in, quote
from creditloom.operators.columns import aggregate, nullify_non_finite
from creditloom.runtime import collect_bounded

_AGGREGATES = {
    "count": "count({})",
    "distinct": "count(DISTINCT {})",
    "sum": "coalesce(sum({}), 0)",
    "mean": "avg({})",
    "min": "min({})",
    "max": "max({})",
    "tally": "sum(bigint({}))",
}
# Functions used to merge partial aggregates. A mean is stored as a sum and a count.
_MERGE_FUNCTIONS = {
    "count": "sum",
    "sum": "sum",
    "tally": "sum",
    "min": "min",
    "max": "max",
}


@dataclass(frozen=True)
class Measure:
    """An output column that aggregates a SQL expression per key, ignoring nulls.

    If all values are null, 'count', 'distinct' and 'sum' return 0, while 'mean', 'min' and 'max' return null.
    'tally' counts the rows where a condition is true, and returns null if the condition is null in every row.
    """

    name: str
    function: str
    source: str

    def __post_init__(self):
        if self.function not in _AGGREGATES:
            raise ValueError(
                f"function must be one of {list(_AGGREGATES)}, not {self.function!r}"
            )

    def column(self) -> Column:
        """Return the aliased aggregate. The name may come from the data, so it is not interpolated into SQL."""
        return expr(_AGGREGATES[self.function].format(self.source)).alias(self.name)

    def parts(self) -> list[Measure]:
        """Decompose this measure into partial aggregates that can be merged across batches."""
        if self.function == "distinct":
            raise ValueError(
                f"{self.name}: exact distinct counts cannot be merged across batches"
            )
        if self.function == "mean":
            return [
                Measure(f"{self.name}_total", "sum", f"double({self.source})"),
                Measure(f"{self.name}_n", "count", self.source),
            ]
        return [self]

    def from_parts(self) -> str:
        """Return the named SQL expression that computes this measure from its partial aggregates."""
        names = [quote(part.name) for part in self.parts()]
        return (
            f"try_divide({', '.join(names)}) AS {quote(self.name)}"
            if self.function == "mean"
            else names[0]
        )


def build_measures(prefix: str, source: str, *functions: str) -> list[Measure]:
    """Build one measure of ``source`` per aggregate function, named ``<prefix>_<function>``."""
    return [Measure(f"{prefix}_{function}", function, source) for function in functions]


def category_count_measures(
    column: str, prefix: str, values: Iterable[str], remove: str = ""
) -> list[Measure]:
    """Build one row count measure per category, sorted by name.

    Each name is the prefix plus the lowercased value, with spaces replaced by underscores and the
    characters in ``remove`` dropped. Values that normalize to the same name are counted together.
    """
    values_by_name = defaultdict(list)
    for value in values:
        values_by_name[
            prefix + value.lower().translate(str.maketrans(" ", "_", remove))
        ].append(value)
    return [
        Measure(name, "tally", is_in(quote(column), values_by_name[name]))
        for name in sorted(values_by_name)
    ]


def collect_pivot_values(df: DataFrame, column: str) -> list[str]:
    """Collect the sorted, distinct non-null values of a pivot column, enforcing ``spark.sql.pivotMaxValues``."""
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    distinct_values = (
        df.selectExpr(f"{quote(column)} AS value")
        .filter("value IS NOT NULL")
        .distinct()
    )
    rows = collect_bounded(
        distinct_values,
        max_values,
        f"values of {column} to pivot (see spark.sql.pivotMaxValues)",
    )
    return sorted(row.value for row in rows)


def aggregate_by_key(df: DataFrame, key: str, measures: Sequence[Measure]) -> DataFrame:
    """Compute the given measures for each non-null key. NaN and infinite values are treated as null."""
    cleaned = nullify_non_finite(df).filter(f"{quote(key)} IS NOT NULL")
    if not measures:
        return cleaned.select(quote(key)).distinct()
    return cleaned.groupBy(quote(key)).agg(*(measure.column() for measure in measures))


def count_distinct_by_key(
    df: DataFrame, key: str, column: str, output_column: str = "n_distinct"
) -> DataFrame:
    """Return the exact number of distinct non-null values per key."""
    return aggregate_by_key(
        df, key, [Measure(output_column, "distinct", quote(column))]
    )


def count_pivot(
    df: DataFrame,
    key: str,
    column: str,
    prefix: str,
    values: Iterable[str] | None = None,
) -> DataFrame:
    """Pivot to one row per key and one count column per given or observed category, skipping null categories."""
    count_measures = category_count_measures(
        column, prefix, collect_pivot_values(df, column) if values is None else values
    )
    return aggregate_by_key(
        df.filter(f"{quote(column)} IS NOT NULL"), key, count_measures
    )


@dataclass(frozen=True)
class Rollup:
    """A feature table definition: measures per key, plus ratios mapping a name to (numerator, denominator)."""

    key: str
    measures: Sequence[Measure]
    ratios: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    def apply(self, history: DataFrame) -> DataFrame:
        """Compute the feature table from a batch or streaming DataFrame."""
        return self._with_ratios(aggregate_by_key(history, self.key, self.measures))

    def partial(self, history: DataFrame) -> DataFrame:
        """Compute partial aggregates per key that can be merged with those of later batches."""
        return aggregate_by_key(history, self.key, self._parts())

    def merge(self, partials: DataFrame, *extra_aggs: str) -> DataFrame:
        """Merge partial aggregates into one row per key, along with any extra SQL aggregates."""
        merge_exprs = (
            f"{_MERGE_FUNCTIONS[part.function]}({quote(part.name)}) AS {quote(part.name)}"
            for part in self._parts()
        )
        return aggregate(partials, [self.key], *merge_exprs, *extra_aggs)

    def finish(self, partials: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Compute the feature table from merged partial aggregates, with the ``keep`` columns last."""
        passthrough_columns = [quote(name) for name in keep]
        measures = partials.selectExpr(
            quote(self.key),
            *(measure.from_parts() for measure in self.measures),
            *passthrough_columns,
        )
        features = self._with_ratios(measures)
        return features.select(
            *(quote(name) for name in features.columns if name not in keep),
            *passthrough_columns,
        )

    def _parts(self) -> list[Measure]:
        return [part for measure in self.measures for part in measure.parts()]

    def _with_ratios(self, measures: DataFrame) -> DataFrame:
        ratio_exprs = (
            f"{safe_ratio(*map(quote, pair))} AS {quote(name)}"
            for name, pair in self.ratios.items()
        )
        return measures.selectExpr("*", *ratio_exprs)
