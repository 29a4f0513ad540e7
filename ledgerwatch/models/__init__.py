"""Models trained on transactions, cases and alerts."""
