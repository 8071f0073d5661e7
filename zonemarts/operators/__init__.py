"""Reusable DataFrame operators that handle data skew by user, location or channel."""
