"""Column expressions for parsing dirty text, UTC dates and JSON row images, plus SQL functions."""
