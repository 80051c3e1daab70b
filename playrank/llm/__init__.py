"""Text corpus preprocessing for language-model training: extraction, deduplication, filtering and tokenisation.

The operators read `doc_id` and `text` and ignore other columns, regardless of name. Null text is treated as an empty
string, and documents are never truncated. `playrank.llm.jobs` applies each operator to a directory of tables.
"""
