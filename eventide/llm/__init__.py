"""Preparing text for training language models: filters, deduplication, chat formatting and packing."""
