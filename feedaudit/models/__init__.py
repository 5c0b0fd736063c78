"""Models trained on feed data for daily forecasting, fault scoring and fault clustering."""
