"""Reports and exports for analysts, built from a stored star schema."""
