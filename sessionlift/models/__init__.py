"""Cross-validated gradient-boosted trees on MLlib: training, scoring, persistence and tuning."""
