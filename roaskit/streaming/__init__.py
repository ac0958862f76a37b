"""Structured Streaming versions of the ingest and refresh jobs.

Sources are folders of Parquet files that arrive over time (landed file
lines, raw order rows, raw campaign rows). Progress lives in each query's
checkpoint; sinks write each micro-batch once into a folder named by its
batch id, so a batch replayed after a restart is found committed and skipped.
Results are read back by merging the committed batches.
"""
