"""DataFrame -> DataFrame building blocks: cleaning, features, encoders, metrics, models, ensembling."""
