"""Machine learning counterparts of the rule-based forecast, churn list, segmentation and cross-sell list."""
