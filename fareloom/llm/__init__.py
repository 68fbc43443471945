"""Operators that turn a raw text corpus into training data for language models. See README.md in this folder.

Documents are rows with a `doc_id` (long) and a `text` (string). Unless an operator states otherwise, null text is
treated as empty, ids may be null or duplicated, each row is a separate document, and other columns are ignored.
"""
