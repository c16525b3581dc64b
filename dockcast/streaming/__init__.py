"""Triggered streaming jobs that incrementally update the stored tables as files arrive."""
