"""Parse precipitation readings and classify them for reporting.

Amounts are summed as integer hundredths of an inch, which keeps totals exact and independent of row order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weather service flags: too small to measure, no reading, included in a later day's total, and multi-day total.
TRACE = "T"
MISSING = "M"
DEFERRED = "S"
ACCUMULATED = "A"

# Inclusive lower bounds for moderate, heavy and storm rainfall, in inches per day.
MODERATE_INCHES = 0.10
HEAVY_INCHES = 0.50
STORM_INCHES = 1.00

# A plain decimal under ten million, optionally signed or padded with spaces.
_AMOUNT_PATTERN = r"\A *[+-]?(?:0*\d{1,7}(?:\.\d*)?|\.\d+) *\z"


def parse_hundredths(text: Column) -> Column:
    """Parse a reading as hundredths of an inch, rounded half up. Flagged values (``T``, ``M``, ``0.45A``) are null."""
    # Fast path: most days are dry and can skip the regex and decimal arithmetic.
    return F.when(text == "0.00", 0).when(
        text.rlike(_AMOUNT_PATTERN),
        (text.try_cast("decimal(10,2)") * 100).cast("bigint"),
    )


def to_inches(hundredths: Column) -> Column:
    return hundredths / 100


def to_hundredths(inches: Column) -> Column:
    return F.rint(inches * 100).cast("bigint")


def rain_state(inches: Column) -> Column:
    """Classify precipitation as ``wet``, ``dry`` or ``unknown``."""
    return F.when(inches > 0, "wet").when(inches.isNull(), "unknown").otherwise("dry")


def rain_band(inches: Column) -> Column:
    """Classify precipitation as ``dry``, ``light``, ``moderate``, ``heavy`` or ``unknown``."""
    return (
        F.when(inches.isNull(), "unknown")
        .when(inches <= 0, "dry")
        .when(inches < MODERATE_INCHES, "light")
        .when(inches < HEAVY_INCHES, "moderate")
        .otherwise("heavy")
    )
