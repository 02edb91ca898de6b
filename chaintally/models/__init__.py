"""MLlib models trained on ledger data."""
