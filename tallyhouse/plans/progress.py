"""Track applied changes, so that each incremental refresh processes only the pending ones."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.finance.corrections import Corrections
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.keyset import KeySet
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.lakehouse import Lakehouse, Layer
from tallyhouse.sources.scratch import materialize

_ORDER_KEYS = {"order_changes": "o_orderkey", "line_changes": "l_orderkey"}
_CHANGE_KEY = ["change_id", "feed"]


def reset_progress(lake: Lakehouse, job: str) -> None:
    """Mark all changes as pending again. Use when the job's table is rebuilt from an extract."""
    lake.clear(Layer.STATE, f"{job}_applied")


class PendingChanges:
    """The changes in `corrections` that `job` has not applied yet.

    Pass a view from `Lakehouse.together`, so that progress commits atomically with the job's output.
    """

    def __init__(self, lake: Lakehouse, job: str, corrections: Corrections):
        self._lake = lake
        self._address = (Layer.STATE, f"{job}_applied")
        changes = union_all(
            getattr(corrections, feed).selectExpr(
                "change_id", f"'{feed}' feed", f"{key} order_key"
            )
            for feed, key in _ORDER_KEYS.items()
        )
        if lake.exists(*self._address):
            changes = lookup_join(
                changes, lake.read(*self._address), _CHANGE_KEY, "anti"
            )
        self._pending = materialize(changes.distinct())
        self._touched = corrections.of_orders(KeySet(self._pending.select("order_key")))

    def after(self) -> Corrections:
        """Return the orders that have a pending change, with all of their changes."""
        return self._touched

    def before(self) -> Corrections:
        """Return the same orders as `after`, with only their previously applied changes."""

        def get_applied_changes(feed: str) -> DataFrame:
            pending = self._pending.filter(col("feed") == feed)
            return lookup_join(
                getattr(self._touched, feed), pending, ["change_id"], "anti"
            )

        return replace(
            self._touched, **{feed: get_applied_changes(feed) for feed in _ORDER_KEYS}
        )

    def record(self) -> None:
        applied_keys = self._pending.select(_CHANGE_KEY)
        KeyedTable.sized_for(
            applied_keys, self._lake, *self._address, _CHANGE_KEY
        ).append(applied_keys)
