"""Build the finance report and the dashboard datasets using only the stored marts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit

from tallyhouse.concurrency import map_concurrently
from tallyhouse.finance import dashboards, questions
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.reporting import log_report
from tallyhouse.rules import DEFAULT_SETTINGS, RuleSettings
from tallyhouse.sources.lakehouse import Lakehouse, Layer


@dataclass(frozen=True)
class FinanceReport:
    """The full results for each of the four finance questions."""

    top_customers: DataFrame
    revenue_bridge: DataFrame
    segment_ranks: DataFrame
    top_suppliers: DataFrame

    def headlines(self) -> DataFrame:
        """Summarize all four results as `question`, `place`, `label`, `amount` and `ratio`."""

        def to_headlines(
            question: int, df: DataFrame, *columns: Column | str
        ) -> DataFrame:
            projected = df.select(lit(question), *columns).toDF(
                "question", "place", "label", "amount", "ratio"
            )
            return projected.withColumn("amount", col("amount").cast("double"))

        null_ratio = lit(None).cast("double")
        methods = list(questions.REVENUE_METHODS)
        revenues = self.revenue_bridge.unpivot([], methods, "method", "revenue")
        position = array_position(lit(methods), col("method")).cast("int")
        top_segments = self.segment_ranks.filter("is_leader")
        customers = self.top_customers
        suppliers = self.top_suppliers
        return union_all(
            [
                to_headlines(
                    1,
                    customers,
                    "place",
                    "c_name",
                    "total_net_revenue",
                    "revenue_share",
                ),
                to_headlines(2, revenues, position, "method", "revenue", null_ratio),
                to_headlines(
                    3,
                    top_segments,
                    "year",
                    "c_mktsegment",
                    "avg_order_value",
                    null_ratio,
                ),
                to_headlines(
                    4,
                    suppliers,
                    "place",
                    "s_name",
                    "supplier_net_revenue",
                    "avg_discount",
                ),
            ]
        )


def build_finance_report(
    lake: Lakehouse,
    year: int = questions.REPORT_YEAR,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> FinanceReport:
    """Compute and log the results for the four finance questions from the gold layer."""
    gold = lake.read_all(Layer.GOLD)
    queries = {
        "top_customers": questions.get_top_customers(gold["customer_revenue"]),
        "revenue_bridge": questions.revenue_bridge(gold["yearly_revenue"], year),
        "segment_ranks": questions.rank_segments(
            gold["segment_yearly_order_value"], settings.market_segments
        ),
        "top_suppliers": questions.get_top_suppliers(gold["supplier_performance"]),
    }
    return FinanceReport(
        **map_concurrently(
            lake.spark, queries, lambda name: log_report(name, queries[name])
        )
    )


def build_dashboard_datasets(
    lake: Lakehouse, year: int = questions.REPORT_YEAR
) -> dict[str, DataFrame]:
    """Return the dataset for each of the dashboard's four charts."""
    gold = lake.read_all(Layer.GOLD)
    views = {
        "top_customers": dashboards.top_customers_view(gold["customer_revenue"]),
        "revenue_methods": dashboards.revenue_methods_view(
            gold["yearly_revenue"], year
        ),
        "segment_trend": dashboards.segment_trend_view(
            gold["segment_yearly_order_value"]
        ),
        "top_suppliers": dashboards.top_suppliers_view(gold["supplier_performance"]),
    }
    return {name: view.by(*view.dimensions) for name, view in views.items()}
