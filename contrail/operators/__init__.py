"""DataFrame operators: cleaning, splitting, profiling, encoding, metrics, models,
synthesis, fidelity scoring and request validation."""
