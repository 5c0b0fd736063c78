"""Star schema for audit findings: tables, loading, reconciliation, reporting and maintenance."""
