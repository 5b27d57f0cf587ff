"""Named dimensions and measures that can be evaluated at any grain."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from tallyhouse.operators.frames import alias_columns
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True, eq=False)
class MetricView:
    """A declarative definition of the dimensions and measures available on `source`.

    `dimensions` are row-level expressions and `measures` are aggregates. `overall` names the grand
    total of a measure. `derived` measures are computed after aggregation and may reference all of
    these as well as earlier derived measures, so a ratio is always a ratio of totals.
    Names that start with an underscore are excluded from results.
    """

    source: DataFrame
    dimensions: Mapping[str, Column]
    measures: Mapping[str, Column]
    derived: Mapping[str, Column] = field(default_factory=dict)
    overall: Mapping[str, str] = field(default_factory=dict)

    def by(self, *dimensions: str) -> DataFrame:
        """Compute the measures grouped by `dimensions`."""
        return self.at_grains({"": dimensions}).drop("grain")

    def at_grains(self, grains: Mapping[str, Sequence[str]]) -> DataFrame:
        """Compute the measures for several named grouping sets in one pass over the source.

        Dimensions that are not part of a row's `grain` are null. An empty source returns no rows.
        """
        dimension_names = list(
            dict.fromkeys(name for grain in grains.values() for name in grain)
        )
        if unknown := [name for name in dimension_names if name not in self.dimensions]:
            raise ValueError(f"unknown dimensions: {unknown}")

        grouping_sets: dict[str | None, Sequence[str]] = dict(grains)
        total_label = next(
            (label for label, grain in grains.items() if not grain), None
        )
        if self.overall:
            grouping_sets[total_label] = ()
        metrics_df = self._aggregate(grouping_sets, dimension_names)
        if self.overall:
            metrics_df = materialize(metrics_df)
            totals_df = metrics_df.filter(col("grain").eqNullSafe(total_label))
            metrics_df = metrics_df.filter(col("grain").isNotNull()).withColumns(
                {
                    name: totals_df.select(measure).scalar()
                    for name, measure in self.overall.items()
                }
            )
        for name, expr in self.derived.items():
            metrics_df = metrics_df.withColumn(name, expr)
        return metrics_df.select(
            [name for name in metrics_df.columns if not name.startswith("_")]
        )

    def _aggregate(
        self, grains: Mapping[str | None, Sequence[str]], dimension_names: list[str]
    ) -> DataFrame:
        """Aggregate each source row once per grain, setting unused dimensions to null."""
        grain_index = col("_grain")
        group_keys = {
            name: when(
                grain_index.isin(
                    [i for i, grain in enumerate(grains.values()) if name in grain]
                ),
                self.dimensions[name],
            )
            for name in dimension_names
        }
        label = lit(list(grains))[grain_index].cast("string")
        return (
            self.source.withColumn("_grain", explode(lit(list(range(len(grains))))))
            .groupBy(grain_index, *alias_columns(group_keys))
            .agg(*alias_columns(self.measures))
            .select(label.alias("grain"), *dimension_names, *self.measures)
        )
