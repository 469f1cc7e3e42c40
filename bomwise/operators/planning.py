"""One shortage run over a consistent set of input tables.

:class:`ShortageRun` wires the shortage operators together once, so that
R1, R2, R3 and the component shortage of one run share their intermediates.
The orders are allocated once: the allocation is summed to the R1 grain
(one row per product line, far fewer than orders) and that summary is
reliably checkpointed; component demand, urgency, the short components of
R1 and everything in R2 are derived from it. Only the latest snapshot date
and its site labels reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from bomwise.operators import shortage as S
from bomwise.session import checkpoint_dir

DEFAULT_STATUSES = ("OPEN", "URGENT")


class ShortageRun:
    """The lazy intermediates and reports of one shortage run."""

    def __init__(self, orders: DataFrame, products: DataFrame, as_inventory: DataFrame, bom: DataFrame,
                 inventory: DataFrame, substitutes: DataFrame | None = None,
                 statuses: Sequence[str] | None = DEFAULT_STATUSES, customers: Sequence[str] | None = None,
                 share_summary: bool = True):
        self.share_summary = share_summary
        self.inventory = inventory
        self.as_inventory = as_inventory
        self.substitutes_raw = substitutes
        self.scope = S.select_scope(orders, statuses)
        self.all_products = S.normalize_products(products)
        self.products = S.normalize_products(products, customers)
        self.bom = S.normalize_bom(bom)
        self.as_totals = S.as_stock_totals(as_inventory)
        self.demand = S.open_demand(self.scope, self.products)

    @cached_property
    def allocated(self) -> DataFrame:
        """The orders with what stock covers; shared, as planning it checkpoints the ordered orders."""
        return S.allocate_fifo(self.demand, self.as_totals)

    @cached_property
    def _latest(self):
        return S.latest_date_and_sites(self.inventory)

    @property
    def sites(self) -> list[str]:
        return self._latest[1]

    @cached_property
    def snapshot(self) -> DataFrame:
        return S.latest_snapshot(self.inventory, self._latest[0])

    @cached_property
    def locations(self) -> DataFrame:
        return S.as_location_columns(self.as_inventory)

    @cached_property
    def summary(self) -> DataFrame:
        """The allocation summed per product line.

        When several outputs of the run read it (``share_summary``), it is
        computed once and checkpointed; a run that builds a single output
        keeps it in that output's plan.
        """
        summary = S.order_summary(self.allocated)
        if not self.share_summary:
            return summary
        checkpoint_dir(self.allocated.sparkSession)
        return summary.checkpoint(eager=True)

    @cached_property
    def _demand_and_urgency(self) -> tuple[DataFrame, DataFrame]:
        return S.component_demand_and_urgency(self.summary, self.bom)

    @property
    def component_demand(self) -> DataFrame:
        return self._cache.get("component_demand", self._demand_and_urgency[0])

    @property
    def urgent(self) -> DataFrame:
        return self._demand_and_urgency[1]

    @property
    def shortage(self) -> DataFrame:
        if "shortage" not in self._cache:
            self._cache["shortage"] = S.net_shortage(self.component_demand, self.snapshot)
        return self._cache["shortage"]

    @cached_property
    def _cache(self) -> dict:
        return {}

    def use_written_shortage(self, written: DataFrame) -> None:
        """Build the reports from a written copy of the component shortage (lineage cut there)."""
        self._cache["shortage"] = written
        self._cache["component_demand"] = written

    def exploded(self) -> DataFrame:
        return S.explode_bom(self.allocated, self.bom)

    def short_components(self) -> DataFrame:
        return S.short_components(self.summary, self.bom, self.shortage)

    def r1(self) -> DataFrame:
        return S.product_shortage_report(self.summary, self.short_components(), self.locations)

    def demand_matrix(self) -> DataFrame:
        return S.site_demand_matrix(self.component_demand, self.sites)

    def stock_matrix(self) -> DataFrame:
        return S.site_stock_matrix(self.snapshot, self.component_demand, self.sites)

    def totals(self) -> DataFrame:
        return S.component_totals(self.shortage)

    def substitute_availability(self) -> DataFrame:
        if self.substitutes_raw is None:
            raise ValueError("the run was planned without a substitute table")
        return S.substitute_availability(self.substitutes_raw, self.snapshot)

    def r2(self) -> DataFrame:
        return S.component_shortage_report(self.totals(), self.demand_matrix(), self.stock_matrix(),
                                           self.substitute_availability(), self.sites)

    def r3(self) -> DataFrame:
        return S.producible_report(self.all_products, self.bom, self.snapshot)


def plan_shortage(orders: DataFrame, products: DataFrame, as_inventory: DataFrame, bom: DataFrame,
                  inventory: DataFrame, substitutes: DataFrame | None = None,
                  statuses: Sequence[str] | None = DEFAULT_STATUSES,
                  customers: Sequence[str] | None = None, share_summary: bool = True) -> ShortageRun:
    """Plan a shortage run. ``None`` for statuses or customers means all; ``[]`` means none."""
    return ShortageRun(orders, products, as_inventory, bom, inventory, substitutes, statuses, customers,
                       share_summary)
