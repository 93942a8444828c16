"""Preparation of text and vectors for training language models."""
