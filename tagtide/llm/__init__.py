"""Operators that turn a text corpus and its embeddings into language-model training data.

Documents have `doc_id` and `text` columns; embeddings have `vec_id` and `embedding` columns.
Each operator either returns its own schema, ignoring extra input columns, or adds columns to
its input, overwriting any with the same name.
"""
