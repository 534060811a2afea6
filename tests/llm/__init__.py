"""Tests for the training data operators and the pipeline built from them."""
