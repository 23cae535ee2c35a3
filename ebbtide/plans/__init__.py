"""Runnable jobs and named queries over a folder of input tables."""
