"""Operators that prepare text corpora and embeddings for language-model training.

Each module holds one operator as DataFrame functions; ``queries`` applies each
to a folder's ``documents`` or ``embeddings`` table.  Shared helpers:
``frames`` (written intermediate tables), ``links`` (connected components) and
``encoding`` (token ids of whole texts).
"""
