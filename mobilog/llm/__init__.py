"""Training-data preparation for language models: deduplication, search, scanning, scoring and packing."""
