"""tidemark: keep tables in sync at scale with Spark DataFrames.

The package ingests full or incremental snapshots, stamps lineage, reshapes and
redacts columns and JSON documents, merges batches by key, removes stale or
deleted rows, evolves schemas safely, chunks and embeds text, builds
cross-table inventory and audit views, and exports tables to files,
databases and message shapes.  Every operator takes and returns DataFrames.
"""

from tidemark.spec import SyncContext, TableSpec

__all__ = ["SyncContext", "TableSpec"]
