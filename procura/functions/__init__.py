"""Column expressions and text keys used across the reports."""
