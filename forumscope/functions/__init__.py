"""Column expressions for parsing forum fields, tokenizing titles and computing vector metrics."""
