"""Models trained on the listings: prices, energy ratings, market segments, volumes and anomalies."""
