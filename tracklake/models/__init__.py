"""Trained models that can be saved, loaded and applied to other tracks."""
