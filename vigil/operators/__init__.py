"""DataFrame operators: cleansing, profiling, quantiles, sampling, metrics,
statistics, features, models, tuning, explanation and monitoring."""
