"""Storage I/O for input feeds, landing files and tables."""
