"""DataFrame operators for exploratory analysis. Column names must be plain SQL identifiers."""
