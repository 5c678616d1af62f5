"""Text corpus preprocessing for language model training.

Operators take a document table with ``doc_id`` and ``text``, ignore any other columns regardless
of name, and return a new table. All operators treat null text as empty and produce a result for
every row. Rows with the same id and text get the same result. Text is never truncated or split
across tasks, so task memory grows with document length. Only ``quality_rules`` also reads ``lang``,
to fit its reference statistics; ``style_tree`` takes pages, and ``vector_codes`` takes embeddings.

``style_tree``          main content extraction from web pages
``quality_rules``       deviation of a text from a language's reference statistics
``quality_classifier``  nearest-neighbor quality classification
``toxicity``            bag-of-subwords toxicity classification
``katz``                log probability under an n-gram model
``near_duplicates``     near-duplicate document clustering
``line_dedup``          near-duplicate line removal
``repeats``             repeated passage removal
``decontamination``     benchmark contamination detection
``bpe``                 BPE encoding and decoding
``token_counts``        token counts without the token ids
``search``              top-ranked document retrieval for queries
``vector_codes``        embedding quantization to a few bytes
``queries``             entry points that run each operator on a directory of tables
"""
