"""Parse, validate and audit raw source data."""
