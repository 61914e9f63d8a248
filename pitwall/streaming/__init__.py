"""Structured Streaming jobs: landing the lap topic in bronze and keeping
silver, gold and live views current as records arrive."""
