"""Readers and writers at the edges of the pipeline: stored tables, the lap
topic, and the bronze, silver and gold layers."""
