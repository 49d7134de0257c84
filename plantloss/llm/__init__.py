"""Text corpus preparation for language-model training: filtering, deduplication, formatting, packing and manifests.

Operators take ``docs``, a DataFrame with an integer ``doc_id`` and a string ``text``. The following rules apply
to all of them, and each operator documents any additional behaviour:

* Null text is treated as an empty string, and text is never truncated.
* Empty input produces empty output rather than an error.
* Ties between documents are broken by the smallest ``doc_id``, so results do not depend on partitioning.
* Rows with a null ``doc_id`` are never compared with other rows. Duplicate rows each produce their own output row.
* Operators that return documents pass other columns through, except that an output column overwrites an input column
  of the same name. Operators that return reports, chunks or files neither read nor return other columns.

Nothing else in the library depends on this subpackage.
"""
