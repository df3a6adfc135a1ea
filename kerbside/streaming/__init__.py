"""Structured Streaming versions of the jobs.

None of them uses a watermark. Duplicates and corrections can arrive years late and must still be
detected, so keyed state is retained on disk indefinitely. Each micro-batch looks up only its own
keys.
"""
