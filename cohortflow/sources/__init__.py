"""Readers and writers for tables, CSV, SVMLight text, raw deliveries and saved models."""
