"""Incremental loads with Structured Streaming: the batch jobs applied to newly landed
files only, checkpointed so that a stop, restart or replayed micro-batch gives the
same final state as one batch run over everything."""
