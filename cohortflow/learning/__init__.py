"""Training, scoring and validation of models over sparse patient samples."""
