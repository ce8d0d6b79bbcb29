"""Column-level helpers: JSON values, calendar arithmetic and text folding."""

from receiptlens.functions.dates import (
    as_of_literal,
    month_start,
    require_utc,
    shift_months,
    to_utc_instant,
)
from receiptlens.functions.json import (
    compact_json_at,
    json_type,
    variant_double,
    variant_epoch_millis,
    variant_integer,
    variant_object_id,
    variant_string,
    variant_boolean,
    wrapped_epoch_millis,
)
from receiptlens.functions.text import fold_name, strip_space, zero_pad

__all__ = [
    "as_of_literal",
    "compact_json_at",
    "fold_name",
    "json_type",
    "month_start",
    "require_utc",
    "shift_months",
    "strip_space",
    "to_utc_instant",
    "variant_boolean",
    "variant_double",
    "variant_epoch_millis",
    "variant_integer",
    "variant_object_id",
    "variant_string",
    "wrapped_epoch_millis",
    "zero_pad",
]
