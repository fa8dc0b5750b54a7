"""Operators that turn a raw text corpus into training data for language models.

=====================  ==========================================================================
Filtering              :mod:`.toxicity`, :mod:`.quality`
Deduplication          :mod:`.exact_dedup`, :mod:`.simhash`
Tokenisation           :mod:`.byte_bpe`, :mod:`.token_counts`, :mod:`.packing`, :mod:`.token_files`
Web archives           :mod:`.warc`, :mod:`.capture_index`
Similarity search      :mod:`.top_k`
=====================  ==========================================================================

The text operators read an integer ``doc_id`` and a ``text`` column; see :mod:`.documents` for edge
cases. :mod:`.queries` runs each operator on a directory of tables. Nothing else in the library
depends on this subpackage.
"""
