"""I/O for input tables, text files, published tables and scratch storage."""
