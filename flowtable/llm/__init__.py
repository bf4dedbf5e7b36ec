"""Operators that prepare a text corpus for training language models.

They filter (``quality``, ``language_id``, ``licences``), score (``lm_scoring``), deduplicate (``near_duplicates``),
tokenize (``token_counts``, ``sentence_pieces``, ``packing``), search (``impact_search``) and extract text from web
pages (``html_extraction``). Nothing else in the library depends on this package.

All text operators share these conventions:

* Each input row is a separate document, even if it duplicates another row or has no id.
* Texts are never truncated. A null text is treated as an empty string.
* Empty input produces an empty result.
* ``keep`` lists the input columns to pass through to the result. Other input columns are ignored regardless of
  their names, and an output column overwrites a passthrough column of the same name.
"""
