"""Runnable jobs: each reads the raw tables of a data folder and returns or
publishes a result."""
