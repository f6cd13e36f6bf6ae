"""Detect and redact PII using candidate spans and gradient-boosted trees."""
