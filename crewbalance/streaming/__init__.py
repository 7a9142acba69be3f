"""Streaming jobs that incrementally update tables from schedule exports."""
