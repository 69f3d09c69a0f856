"""Restartable multi-step jobs built from the operators."""
