"""Model training, registration, inference and evaluation."""
