"""Operators that turn a raw text corpus into training data for a language model.

Each takes and returns plain DataFrames; see ``README.md`` in this directory for use cases. All
operators follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes as replacement characters.
- Empty input produces an empty result with the usual schema.
- Columns that an operator does not use may have any name. An added column overwrites an input
  column of the same name.
"""
