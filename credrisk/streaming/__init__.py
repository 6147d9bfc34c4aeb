"""Structured Streaming jobs: scoring, request quarantine, incremental
customer features and RFM, and CSV-export ingestion.

Every sink is written through ``foreachBatch`` into a folder named by the
micro-batch id, replacing that folder if a batch is replayed after a restart,
so the outputs are exactly-once on top of Spark's checkpointed source offsets.
"""
