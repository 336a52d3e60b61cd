"""DataFrame-to-DataFrame operators: features, preparation, exploration,
evaluation, models and scoring decisions."""
