"""Models trained on register data: risk scoring, industry classification, forecasting and outlier detection."""
