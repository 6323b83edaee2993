"""I/O for input tables, CSV text, published tables and scratch storage."""
