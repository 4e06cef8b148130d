"""DataFrame operators: preparation, ordered running counts, drift, metrics,
encoding, training, registry and request validation."""
