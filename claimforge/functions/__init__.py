"""Column functions: text parsing, reason codes and amount bandings."""
