"""Text corpus preprocessing for language model training.

Document operators read only the `doc_id` and `text` columns, so any other columns may have any
name. A document is identified by its ID and text together: rows that match on both get the same
result, and rows that share only the ID are evaluated independently. Empty input gives empty output.
"""
