"""Structured Streaming jobs. Each stores its tables and checkpoint in its own subdirectory of ``work_dir``."""
