"""Model features, each encoded as a small non-null integer for any input row."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    floor,
    length,
    lit,
    log2,
    pmod,
    substring_index,
    when,
    width_bucket,
)

from tillflow.functions.flags import has_error
from tillflow.functions.text import normalize_text

CHANNELS = ("chip transaction", "swipe transaction", "online transaction")
SIZE_STEPS = 16


@dataclass(frozen=True)
class Feature:
    """A categorical feature whose `level` ranges from 0 to `levels` - 1."""

    level: Column
    levels: int


def bucketize(value: Column, low: int, high: int) -> Feature:
    """Assign one bucket per integer from `low` to `high`, clamping outliers. Null maps to 0."""
    bucket = width_bucket(value, lit(low + 1), lit(high), high - low - 1)
    return Feature(coalesce(bucket + 1, lit(0)).cast("int"), high - low + 2)


def hash_encode(text: Column, levels: int) -> Feature:
    """Hash text into a fixed number of levels, handling unseen values without a vocabulary."""
    return Feature(pmod(F.hash(text), lit(levels)), levels)


def log_scaled_amount(dollars: Column) -> Column:
    """Quantize the amount to `SIZE_STEPS` per doubling. Integers keep sums order-independent."""
    return floor(SIZE_STEPS * log2(F.abs(dollars) + 0.01))


def amount_bucket(dollars: Column) -> Feature:
    """Bucket the amount on a log2 scale from $0.25 to $1,024. Refunds get a separate bucket."""
    return bucketize(log2(dollars + 0.01), -2, 10)


def channel() -> Feature:
    """Encode the channel as its 1-based position in `CHANNELS`, or 0 if unknown."""
    position = array_position(lit(list(CHANNELS)), normalize_text("use_chip"))
    return Feature(position.cast("int"), len(CHANNELS) + 1)


def region() -> Feature:
    """Encode the state as online (empty), domestic (two letters) or foreign (a country name)."""
    return bucketize(length("merchant_state") / 2, 0, 2)


def error_kind() -> Feature:
    """Hash-encode the first error reason. Level 0 is reserved for payments without errors."""
    reason = hash_encode(normalize_text(substring_index("error_text", ",", 1)), 31)
    return Feature(when(has_error(), reason.level + 1).otherwise(0), reason.levels + 1)
