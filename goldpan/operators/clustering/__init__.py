"""K-means on sparse vectors: rows with a unique ``doc_id`` and the parallel arrays ``dims`` and ``weights``."""
