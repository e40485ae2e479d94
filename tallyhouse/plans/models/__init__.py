"""Models trained on sales data: risk scoring, rebills, forecasting, selling styles and anomaly detection."""
