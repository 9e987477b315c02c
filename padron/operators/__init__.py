"""Generic table operations that the jobs are built from."""
