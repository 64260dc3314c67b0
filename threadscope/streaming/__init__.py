"""Structured Streaming jobs that keep the archive's results current as files arrive.

Each job reads a watched folder with a declared schema, keeps its progress and state in a
checkpoint folder, and writes through `foreachBatch` sinks that are idempotent per batch
id: a batch replayed after a failure rewrites exactly what it wrote before. Restarting
with the same checkpoint therefore neither loses nor repeats rows.
"""
