"""Batch jobs that read and write the lake. Each is safe to rerun after an interruption at any point."""
