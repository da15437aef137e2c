"""Status definitions and thresholds shared by the analyses."""

# Payment statuses. The business failure rate counts declined payments; investigations and
# monitors also count technical errors.
DECLINED_STATUSES = ("failed", "rejected")
FAILURE_STATUSES = ("failed", "rejected", "error")
COMPLETED_STATUS = "completed"
BOOKED_STATUSES = ("completed", "settled")
IN_FLIGHT_STATUSES = ("pending", "processing")

# Payment types with a delay between completion and settlement.
SETTLING_TYPES = ("SWIFT", "SEPA")

# Minimum amounts for high-value payments and for mandatory reporting.
HIGH_VALUE_THRESHOLD = 100_000
REPORTING_THRESHOLD = 10_000

# Minimum duration of a slow call, in milliseconds.
SLOW_MS = 1000

LATENCY_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
