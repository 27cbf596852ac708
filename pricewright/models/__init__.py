"""Training, persistence, scoring and evaluation metrics for the three customer-response models."""
