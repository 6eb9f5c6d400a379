"""Generic DataFrame transformations with no listing-specific logic. Columns and rules are passed as arguments."""
