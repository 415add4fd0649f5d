"""Text-corpus operators for training data: filtering, deduplication, search, tokenization and packing."""
