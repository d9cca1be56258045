"""Structured Streaming jobs: continuous loan enrichment and a continuously maintained
monthly portfolio mart. Both restart from their checkpoint without loss or repeats."""
