"""Data governance jobs: inventory, profiling, retention and PII protection."""
