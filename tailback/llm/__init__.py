"""Operators that turn crawled documents into training data for language models.

They read the columns ``doc_id`` and ``text``. Unless documented otherwise, they handle edge cases
consistently: null text is treated as empty, rows with a null or duplicate ``doc_id`` are processed
normally, an empty table gives an empty result, and output columns overwrite input columns of the
same name. Nothing else in the library depends on this package.
"""
