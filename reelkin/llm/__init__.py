"""Text corpus preprocessing for language-model training.

Each module implements one DataFrame transformation, and ``queries`` applies them to a data
directory. Documents have the columns ``doc_id``, ``text``, ``lang`` and ``source``; pages have
``page_id``, ``url`` and ``html``; embeddings have ``vec_id``, ``label`` and ``embedding``.

Unless documented otherwise, all operators handle edge cases the same way:

* Null text is treated as an empty string, and long texts are processed without truncation.
* Ids may be null or duplicated. Rows are identified by their content, and each gets its own result.
* Empty input produces an empty result with the usual schema.
* Extra columns may have any names. Operators that return whole rows pass them through, except that
  a column with the same name as an output column is overwritten.
"""
