"""Storage I/O: extracts, CSV files, the warehouse, databases and scratch space."""
