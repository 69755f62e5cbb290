"""Statistical models fitted on Spark: forecasting, imputation, segmentation and anomaly detection."""
