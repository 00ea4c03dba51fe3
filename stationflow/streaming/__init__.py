"""Structured Streaming jobs: landing the topic, normalising payloads, windowed statistics, alerts.

Jobs write each micro-batch through ``foreachBatch`` into files that belong to
that stream and batch alone. A batch that is re-run after a failure (same id,
same offsets) does not add its rows twice, streams with checkpoints of their
own can share a table, and the checkpoint commits a batch only after every
write has finished.
"""
