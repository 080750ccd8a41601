"""Models trained on the brewery directory: territory clustering, imputation and anomaly detection."""
