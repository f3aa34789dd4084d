"""Runnable jobs: read the tables of a folder, run operators, write the produced tables."""
