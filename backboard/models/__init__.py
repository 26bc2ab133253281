"""Models trained on shot data: ratings, probabilities, clusters, forecasts and outliers."""
