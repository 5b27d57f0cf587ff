"""Log small summary reports from jobs."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("tallyhouse")


def log_report(title: str, df: DataFrame) -> DataFrame:
    """Collect and log a report, and return it as a local DataFrame to avoid recomputation.

    Use only for results of bounded size, such as one row per table, check or month.
    """
    arrow_table = df.toArrow()
    if log.isEnabledFor(logging.INFO):
        text = arrow_table.to_pandas(integer_object_nulls=True).to_string(
            index=False, max_colwidth=60
        )
        log.info("%s\n%s", title, text)
    return df.sparkSession.createDataFrame(arrow_table, df.schema)
