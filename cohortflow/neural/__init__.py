"""Data-parallel training and batch scoring of networks over EEG signals and visit sequences."""
