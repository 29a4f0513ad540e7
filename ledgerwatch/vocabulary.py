"""Labels used in stored data. Dashboards and downstream systems depend on these exact values."""

# Transaction types.
DEPOSIT = "Deposit"
TRANSFER = "Transfer"
WITHDRAWAL = "Withdrawal"
TRANSACTION_TYPES = (DEPOSIT, TRANSFER, WITHDRAWAL)
OUTFLOW_TYPES = (TRANSFER, WITHDRAWAL)

# Rule names, stored as an alert's fraud_type.
HIGH_AMOUNT = "HIGH_AMOUNT"
HIGH_TRANSACTION_COUNT = "HIGH_TRANSACTION_COUNT"
SUSPICIOUS_AMOUNT = "SUSPICIOUS_AMOUNT"
MISSING_FIELD = "MISSING_FIELD"
INVALID_TYPE = "INVALID_TYPE"
NEGATIVE_AMOUNT = "NEGATIVE_AMOUNT"
PATTERN_ANOMALY = "PATTERN_ANOMALY"

DAILY_RULES = (HIGH_TRANSACTION_COUNT, SUSPICIOUS_AMOUNT)
QUALITY_RULES = (MISSING_FIELD, INVALID_TYPE, NEGATIVE_AMOUNT)
HIGH_LEVEL_RULES = (HIGH_AMOUNT, *DAILY_RULES)
ALL_RULES = (*HIGH_LEVEL_RULES, *QUALITY_RULES, PATTERN_ANOMALY)

# Placeholder transaction id, type and currency for daily aggregate alerts.
DAILY_TRANSACTION_ID = "DAILY_AGG"
DAILY_TRANSACTION_TYPE = "MULTIPLE_TXNS"
DEFAULT_CURRENCY = "IRR"

# Statuses of an investigation case.
OPEN = "OPEN"
IN_REVIEW = "IN_REVIEW"
CONFIRMED = "CONFIRMED"
DISMISSED = "DISMISSED"
