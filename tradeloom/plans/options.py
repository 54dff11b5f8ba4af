"""Run options of a trade-panel job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from tradeloom.operators.gravity import DEFAULT_GRAVITY_VARIABLES
from tradeloom.operators.indicators import DEFAULT_SERIES
from tradeloom.operators.trade import DEFAULT_PRODUCT_LEVEL, DEFAULT_TRADE_FILTERS


@dataclass(frozen=True)
class PanelOptions:
    """What a run selects and attaches.

    ``years``: years to take (``None`` keeps every year).
    ``reporters`` / ``partners``: ISO3 lists; ``None`` or ``["all"]`` means every
    country of the code table (for partners: no filter).
    ``series``: indicator series to attach; ``keep_codes`` names their columns by
    code instead of by catalog description.
    ``trade_filters``: exact-match request filters; ``product_level``: ``AG<n>``
    or a comma-separated code list.
    ``gravity_variables``: pair attributes to attach, or ``"all"``.
    ``every_column``: keep trade columns that the library doesn't know, instead of dropping them.
    ``merge``: build the panel and report (``False`` stops after the inputs).
    """

    years: Sequence[int] | None = None
    reporters: Sequence[str] | None = None
    partners: Sequence[str] | None = None
    series: Sequence[str] = DEFAULT_SERIES
    keep_codes: bool = False
    trade_filters: Mapping[str, str] = field(default_factory=lambda: dict(DEFAULT_TRADE_FILTERS))
    product_level: str | Sequence[str] | None = DEFAULT_PRODUCT_LEVEL
    gravity_variables: Sequence[str] | str = DEFAULT_GRAVITY_VARIABLES
    every_column: bool = False
    merge: bool = True

    @property
    def level_name(self) -> str:
        lvl = self.product_level
        return lvl if isinstance(lvl, str) else "custom"

    def partner_list(self):
        """Partner filter list, ``None`` for all; reporters and partners are upper-cased."""
        if self.partners is None or list(self.partners) == ["all"]:
            return None
        return [p.upper() for p in self.partners]

    def reporter_list(self):
        if self.reporters is None or list(self.reporters) == ["all"]:
            return None
        return [r.upper() for r in self.reporters]


# The year span of the landed extracts.
ALL_YEARS = tuple(range(2000, 2024))
