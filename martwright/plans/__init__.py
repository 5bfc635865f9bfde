"""Storage policies and whole-pipeline runs around the models."""
