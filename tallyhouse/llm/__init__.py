"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Its operators share three conventions:

- Null text is treated as an empty string, and text is never truncated.
- Operators that add columns preserve all rows, including duplicates, and all other columns. An input
  column with the same name as an output column is overwritten.
- An empty input produces an empty result with the usual schema.
"""
