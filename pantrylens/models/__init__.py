"""Machine learning jobs: recommendations, predictions, segmentation, embeddings and outlier detection."""
