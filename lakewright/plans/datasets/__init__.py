"""Training dataset preparation: features, splits, shards, exports and versioning."""
