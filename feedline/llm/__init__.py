"""Preparing text for language-model training: licences, secrets, quality, duplicates, tokens, packing.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the tables ``documents``, ``pages`` and ``embeddings``.
"""
