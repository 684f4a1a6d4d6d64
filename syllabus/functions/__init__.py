"""Column-level functions: text handling, parsing and date cut-offs."""
