"""DataFrame -> DataFrame building blocks: cleaning, features, scores and reports."""
