"""Settings and errors shared by all order loaders."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from tillcast.functions.text import MISSING_PRODUCT

# The header names that channels use for each order field.
HEADER_ALIASES = {
    "id": ("order_id", "id", "order_no"),
    "product": ("product", "product_name", "item"),
    "price": ("price", "unit_price", "cost"),
    "quantity": ("quantity", "qty", "units"),
    "time": ("created_at", "timestamp", "date", "event_time"),
}
FIELDS = tuple(HEADER_ALIASES)
REQUIRED_FIELDS = ("product", "price", "time")
REPAIR_MODES = ("wide", "all", "none")


class LoadError(ValueError):
    """Raised when a feed or file cannot be loaded as is."""


@dataclass(frozen=True)
class LoadRules:
    """Options for parsing raw orders.

    Attributes:
        aliases: Additional lowercase header names for any of the fields in ``HEADER_ALIASES``.
        repair: Which CSV lines have their thousands commas removed before splitting: those with more
            fields than their header (``wide``), ``all``, or ``none``. Note that ``all`` also merges a
            price of 40 and a quantity of 100 into 40100.
        day_first_sources: Channels in which ``03-05-2024`` is 3 May rather than 5 March.
        free_form_dates: Whether to fall back to free-form parsing for dates that match no known format.
        missing_product: The default product name for lines that have none.
        multi_line: Whether a quoted CSV field may contain line breaks. Off by default, because a single
            unclosed quote would merge the following lines into one malformed record.
    """

    aliases: Mapping[str, Sequence[str]] = field(default_factory=dict)
    repair: Literal["wide", "all", "none"] = "wide"
    day_first_sources: Sequence[str] = ()
    free_form_dates: bool = False
    missing_product: str = MISSING_PRODUCT
    multi_line: bool = False

    def __post_init__(self) -> None:
        if self.repair not in REPAIR_MODES:
            raise ValueError(
                f"repair must be one of {REPAIR_MODES}, not {self.repair!r}"
            )
        if unknown_fields := sorted(set(self.aliases) - set(FIELDS)):
            raise ValueError(
                f"Aliases are given for {unknown_fields}, but the order fields are {FIELDS}"
            )

    def headers_for(self, order_field: str) -> tuple[str, ...]:
        """Return all accepted header names for an order field."""
        return (*HEADER_ALIASES[order_field], *self.aliases.get(order_field, ()))


DEFAULT_RULES = LoadRules()
