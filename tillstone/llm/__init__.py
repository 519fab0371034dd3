"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column; both may contain
duplicates or nulls. Reports return one row per input row and ignore other columns. Filters and text transforms
preserve the input columns, regardless of their names. Nothing else in the library depends on this package.
"""
