"""Jobs: runnable plans over a folder of source tables."""
