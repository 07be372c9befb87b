"""Readers for the review corpus, raw JSON deliveries, model labels and the lexicon."""
