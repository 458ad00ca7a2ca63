"""Structured Streaming jobs. Each job stores checkpoints under its root directory and resumes from them."""
