"""Structured Streaming jobs that incrementally update the marts' facts as files arrive."""
