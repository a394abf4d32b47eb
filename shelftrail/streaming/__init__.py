"""Structured Streaming jobs. Each resumes from the checkpoint in its directory after a restart."""
