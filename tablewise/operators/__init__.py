"""DataFrame-in, DataFrame-out operators: validation, profiling, sampling,
features, models and metrics."""
