"""Structured Streaming jobs: continuous capture, validation, replay protection, loading and reports.

Every job reads its source with ``readStream``, keeps its progress in a
checkpoint folder, and writes through ``foreachBatch`` into folders keyed by
batch id. A retried batch overwrites its own folder, so a restart from the
checkpoint neither loses nor repeats rows. No job uses a watermark: late rows
are never dropped, they revise the days they belong to.
"""
