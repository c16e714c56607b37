"""DataFrame-to-DataFrame operators: cleaning, statistics, splits, resampling,
metrics, ranking lists, models and recommendations."""
