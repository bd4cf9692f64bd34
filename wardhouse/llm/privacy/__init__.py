"""Detection and replacement of personal data (PII) and secrets."""
