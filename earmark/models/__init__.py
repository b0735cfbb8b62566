"""Models for recommendation, segmentation, prediction and forecasting."""
