"""Streaming forms of the jobs (Structured Streaming).

Every stream keeps its offsets in a checkpoint folder and writes each
micro-batch's output under ``batch_id=N`` of its output folder, so a batch
replayed after a failure replaces exactly what it wrote before: results are
never lost and never written twice.
"""
