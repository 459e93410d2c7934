"""Physical layout of published tables: partitioning, clustering, versions, retention."""
