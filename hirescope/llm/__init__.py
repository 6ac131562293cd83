"""Preparing text for language-model training: filters, deduplication,
tokenization and packing of document tables at corpus scale."""
