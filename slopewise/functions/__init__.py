"""Column expressions: arithmetic, bands, calendar fields, error metrics and predictions."""
