"""Runnable jobs: each reads the input tables of a folder and returns a DataFrame."""
