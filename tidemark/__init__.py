"""tidemark: change-data-capture analytics on Spark.

Reads landed change logs (JSON change envelopes keyed by log position) and
typed table snapshots, turns envelopes into typed rows, keeps dimension
tables current through upserts and deletes, enriches facts with the
dimension row in force at their log position, and publishes append-only
JSON records or keyed upsert records with tombstones.  Every operator is a
DataFrame-to-DataFrame function usable in batch backfills; the streaming
package runs the same logic under Structured Streaming with checkpoints.
"""

__version__ = "0.1.0"
