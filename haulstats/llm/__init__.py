"""Operators that prepare a text corpus for LLM training. The rest of the library does not depend on them.

``warc``             WARC writing with revisit records, and corruption-tolerant reading
``html_text``        main-content extraction from web pages
``toxicity``         sparse toxicity classifier
``exact_dedup``      exact text deduplication
``jaccard_join``     near-duplicate text detection by Jaccard similarity
``embedding_dedup``  near-duplicate embedding detection by cosine similarity
``chat``             conversion of chat event logs to training text with a loss mask
``bpe``              byte-level BPE encoding and decoding
``packing``          document packing into fixed-length sequences
``token_counts``     token counts for documents in flat token files
"""
