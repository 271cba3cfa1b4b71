"""Models trained on baskets: recommendations, embeddings, clusters, forecasts and topics."""
