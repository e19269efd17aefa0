"""Report parameters: the period, the calendar bounds and the four slicers."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class Period:
    """An inclusive range of purchase dates."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", _as_date(self.start))
        object.__setattr__(self, "end", _as_date(self.end))
        if self.end < self.start:
            raise ValueError(f"period ends before it starts: {self.start} > {self.end}")

    @classmethod
    def of(cls, start: dt.date | str, end: dt.date | str) -> Period:
        return cls(_as_date(start), _as_date(end))


# Default reporting period and calendar of the marketplace reports.
DEFAULT_PERIOD = Period.of("2017-01-01", "2018-07-31")
DEFAULT_CALENDAR = Period.of("2016-01-01", "2018-12-31")

# Default thresholds: month-on-month materiality in currency units, the minimum
# number of reviews before a seller's score is shown, and the concentration cut.
DEFAULT_MATERIALITY = 50_000
DEFAULT_MIN_REVIEWS = 20
DEFAULT_TOP_SELLERS = 10

# Statuses that count as cancelled.
CANCELLED_STATUSES = ("canceled", "unavailable")
DELIVERED = "delivered"


def _tuple_or_none(values) -> tuple | None:
    if values is None:
        return None
    if isinstance(values, str):
        return (values,)
    return tuple(values)


@dataclass(frozen=True)
class Filters:
    """The report slicers. ``None`` means the slicer is unset (everything passes).

    ``period`` reaches all three facts through the purchase date; ``customer_states``
    filters on the person's most recent state and also reaches every fact;
    ``categories`` and ``seller_states`` filter order lines only.
    """

    period: Period | None = DEFAULT_PERIOD
    categories: tuple[str, ...] | None = None
    customer_states: tuple[str, ...] | None = None
    seller_states: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "categories", _tuple_or_none(self.categories))
        object.__setattr__(self, "customer_states", _tuple_or_none(self.customer_states))
        object.__setattr__(self, "seller_states", _tuple_or_none(self.seller_states))

    def without(self, *names: str) -> Filters:
        """The same filters with the named slicers cleared."""
        return replace(self, **{n: None for n in names})

    def order_level(self) -> Filters:
        """Only the slicers that reach orders: period and customer state."""
        return self.without("categories", "seller_states")
