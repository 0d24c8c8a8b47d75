"""Storage I/O for input tables, published tables, files and databases."""
