"""ML models on the star schema: segments, forecasts, repeat purchases, recommendations, demand."""
