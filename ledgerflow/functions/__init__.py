"""Column expressions: parsing extract text, header names, wall-clock times."""
