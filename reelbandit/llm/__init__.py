"""Training-data operators for text corpora: cleaning, deduplication, search, archives and packing."""
