"""Preparation of training data for language models: counting, cleaning, deduplicating, mixing and packing."""
