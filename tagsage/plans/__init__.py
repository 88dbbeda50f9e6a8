"""Whole jobs: the index build, ingest, serving loads, dataset utilities and
the runnable jobs over a folder of input tables."""
