"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and, below it,
the thin query that runs it over the tables of a folder.  Shared helpers:
``textbytes`` (vectorised hashes of words and n-grams), ``ordering`` (work that
needs neighbouring rows in id order), ``folds`` (training folds) and
``subwords`` (a linear classifier over subword vectors).
"""
