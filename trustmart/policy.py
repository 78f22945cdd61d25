"""Business rules shared by all jobs."""

from datetime import date
from decimal import Decimal

# Static exchange rates, in USD per unit. These are also the accepted currencies.
USD_RATES = {"USD": Decimal("1.00"), "EUR": Decimal("1.08"), "GBP": Decimal("1.27")}

# Accepted order line statuses.
ORDER_STATUSES = ("completed", "cancelled", "refunded", "pending")

# Default labels for a missing country or category.
UNKNOWN_COUNTRY = "Unknown"
UNCATEGORIZED = "Uncategorized"

# Default reporting date for the named queries. Jobs never derive it from the system
# clock, so reruns are reproducible.
REPORT_DATE = date(2025, 9, 1)
