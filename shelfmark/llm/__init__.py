"""Operators that turn a raw text corpus into training data. The rest of the library does not depend on them.

Documents are rows with `doc_id` and `text` columns. Operators that add columns overwrite any with the same
name and preserve the rest. Operators with their own output schema ignore extra input columns.
"""
