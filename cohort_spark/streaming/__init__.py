"""Structured Streaming jobs: incremental VCF ingest, run-status monitoring and daily
safety-report counts. All use checkpointed file-source streams; outputs are either the
exactly-once file sink or versioned snapshots written by ``foreachBatch`` under the
batch id, so a replayed batch rewrites the same snapshot instead of adding rows."""
