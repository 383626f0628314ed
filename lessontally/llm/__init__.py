"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and its own parameters; ``plans`` binds them to a directory of tables.
Document tables have an integer ``doc_id`` column and a ``text`` column. All operators treat null text
as empty, process text of any length without truncation, and return an empty result for empty input.
Extra columns are ignored or passed through, regardless of their names.

Nothing else in the library imports this package.
"""
