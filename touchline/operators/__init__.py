"""DataFrame -> DataFrame jobs: flattening, warehouse merges, formations, market and audit."""
