"""Models trained on historical data: triage predictions, arrival forecasts and feed anomalies."""
