"""Batch jobs: each reads its input paths, applies operators and writes named tables."""
