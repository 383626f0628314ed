"""Batch jobs that connect operators to sinks. Each is safe to rerun after an interruption.

Each job uses its own subdirectory of ``work_dir``, so jobs can share a working directory.
"""
