"""Column-level functions: parsing, rounding, text keys and geometry."""
