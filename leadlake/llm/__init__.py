"""Preparing text for language-model training: scoring, deduplication, decontamination, packing and more."""
