"""Text preparation for language-model training: filtering, deduplication, formatting and packing.

Unless documented otherwise, operators read ``doc_id`` and ``text`` and handle edge cases as follows:

* Null text is treated as an empty string. Texts are never truncated.
* Every input row is a separate document, even if its ``doc_id`` is null or duplicated.
* Other columns are ignored, whatever their names. Functions that return documents preserve them.
* Empty input produces an empty result with the usual schema.
"""
