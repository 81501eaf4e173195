"""Similarity, ranking, prediction and segmentation models trained on ratings and tags."""
