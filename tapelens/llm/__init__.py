"""Prepare language model training data from a document corpus.

The operators take a DataFrame with an integer id column and a text column (``doc_id`` and ``text``
by default) and handle edge cases consistently:

* Null text is treated as an empty string, and long texts are never truncated.
* Null ids sort last. Ids need not be unique, and duplicate rows are all processed.
* Other columns are never read, regardless of name. Filters and rewrites pass them through.
* Empty input produces an empty result with the usual schema.

Nothing else in ``tapelens`` depends on this package.
"""
