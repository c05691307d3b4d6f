"""Structured Streaming jobs. All resume from their checkpoints without data loss or duplicates."""
