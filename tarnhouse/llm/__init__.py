"""Operators that turn a raw corpus into training data: filters, deduplication, redaction, mixing, packing and search.

Documents are rows with an integer `doc_id` and a `text` column. Unless documented otherwise, operators preserve all
input rows and columns, and added columns overwrite input columns of the same name. Null text is treated as empty.
"""
