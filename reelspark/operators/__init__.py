"""DataFrame -> DataFrame building blocks; each keeps the columns it does not touch."""
