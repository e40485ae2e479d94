"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with a `doc_id` and a `text`; vectors are rows with a `vec_id` and an `embedding`.
Unless documented otherwise, operators treat null text as empty, do not truncate long text,
return empty output for empty input, and ignore extra columns. An operator that adds a column
overwrites any existing column with the same name.
"""
