"""Data quality checks, audits, monitors and lineage reports."""
