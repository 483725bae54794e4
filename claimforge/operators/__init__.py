"""DataFrame-to-DataFrame operators of the intake and its analytics."""
