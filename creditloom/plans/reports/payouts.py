"""Payouts that feed the conversion sheet, partitioned by application date.

A nightly batch of drawdowns references applications from many earlier dates, and the report rows
for each of those dates must be recomputed. The other drawdowns of those applications are spread
across all raw extracts, so this table colocates them in one partition per application date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditloom.domain import is_paid_out
from creditloom.functions.columns import holds
from creditloom.operators.joins import lookup_join, anti_join
from creditloom.plans.ingest.pulls import valid_drawdowns
from creditloom.runtime import materialize
from creditloom.scope import Scope
from creditloom.sources.daily_table import DailyTable

_PAYOUT_COLUMNS = (
    "application_id",
    "drawdown_id",
    "product",
    "draw_date",
    "status",
    "amount",
)


class ValidPayoutStore:
    """A `table` of valid payouts for the stored `applications`, partitioned by application date.

    Includes payouts that have been extracted but whose drawdown date no run has stored yet.
    """

    def __init__(self, table: DailyTable, applications: DailyTable):
        self._table = table
        self._applications = applications

    def exists(self) -> bool:
        """Return whether any run has written the payout table, even if it is empty."""
        return self._table.exists()

    def of(self, scope: Scope) -> DataFrame:
        """Read payouts for the application dates in `scope`, ignoring its product filter."""
        return self._table.read(Scope(scope.days))

    def replace(self, drawdowns: DataFrame) -> None:
        """Rebuild the whole table from the full set of valid `drawdowns`."""
        self._table.replace(
            _join_application_dates(drawdowns, self._applications.read())
        )

    def update(
        self,
        scope: Scope,
        raw_drawdowns: DataFrame,
        recompute_scope: Scope,
        draw_scope: Scope,
    ) -> None:
        """Idempotently update the date partitions in `scope` without reading any others.

        `raw_drawdowns` contains every raw version of the drawdowns that belong to applications in
        `recompute_scope` or are dated in `draw_scope`. Existing payouts in either group are dropped
        first, so a drawdown missing from a corrected extract is also deleted.
        """
        applications = self._applications.read(Scope(scope.days))
        retained_ids = applications.filter(
            ~holds(recompute_scope.covers("biz_date"))
        ).select("application_id")

        def get_retained_payouts(existing_payouts: DataFrame) -> DataFrame:
            candidates = existing_payouts.filter(~holds(draw_scope.covers("draw_date")))
            retained = lookup_join(
                candidates, retained_ids, ["application_id"], ["drawdown_id"], "inner"
            )
            return anti_join(retained, raw_drawdowns.select("drawdown_id"))

        # Materialize the drawdowns so that their size is known and hot keys are cheap to detect.
        drawdowns = materialize(
            valid_drawdowns(raw_drawdowns).select(*_PAYOUT_COLUMNS), "pulled-payouts"
        )
        self._table.revise(
            _join_application_dates(drawdowns, applications),
            scope.days,
            get_retained_payouts,
        )


def _join_application_dates(drawdowns: DataFrame, applications: DataFrame) -> DataFrame:
    payouts = drawdowns.filter(is_paid_out()).select(*_PAYOUT_COLUMNS)
    application_dates = applications.select("application_id", "biz_date")
    return lookup_join(
        payouts, application_dates, ["application_id"], ["drawdown_id"], "inner"
    )
