"""Preparation of training text for language models: filtering, deduplication,
search, tokenisation, packing and archiving, each as a Spark job over the
whole of its table."""
