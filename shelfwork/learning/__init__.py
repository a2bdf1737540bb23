"""Model training and inference on the catalog."""
