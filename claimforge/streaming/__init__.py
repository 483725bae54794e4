"""Structured Streaming versions of the intake: validation, lake load and live KPIs."""
