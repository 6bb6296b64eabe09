"""Text preprocessing for LLM training: tokenisation, filtering, deduplication and packing.

Text operators take a DataFrame with an integer `doc_id` and a string `text`. They read no other
columns unless documented, so additional columns may have any name.
"""
