"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. All operators treat null text
as empty and invalid UTF-8 bytes as U+FFFD, and return an empty result for empty input. Extra
columns do not affect an operator, regardless of their names. Each operator documents how it
handles null and duplicate ids.

Nothing else in the library imports this package.
"""
