"""Corpus preparation for language model training: filtering, deduplication, tokenization, packing and sharding.

Operators take a DataFrame of *documents* with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

* null text is treated as empty, and text is never truncated, regardless of length;
* empty input produces empty output;
* extra columns may have any name, but are overwritten by an output column with the same name.

Each operator documents how it handles null ids, duplicate rows and ties. The rest of the library does not depend on
this package.
"""
