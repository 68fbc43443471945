"""Model training, scoring and explainability on DataFrames."""
