"""User behaviour models: churn, conversion, segmentation and product recommendations."""
