"""Corpus preparation for LLM training: filtering, deduplication, mixing and formatting.

Nothing else in formbook depends on this subpackage. It additionally requires `xxhash` and
`pyahocorasick` on the executors.
"""
