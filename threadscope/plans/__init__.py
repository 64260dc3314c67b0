"""Runnable jobs: each reads the archive's tables from a folder and returns a report."""
