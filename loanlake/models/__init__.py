"""Models for default risk, customer segmentation and income imputation."""
