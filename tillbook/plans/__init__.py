"""Batch jobs: each reads its inputs, applies operators and stores the result."""
