"""Text corpus preprocessing for language model training: extraction, filtering, deduplication and tokenization.

Nothing else in the library imports this package. The `jobs` module applies each operator to a directory of tables.
"""
