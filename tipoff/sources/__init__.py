"""Schema-validated input readers and storage for tables, reports and scratch data."""
