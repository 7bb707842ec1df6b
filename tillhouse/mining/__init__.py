"""Data mining on sales: basket analysis, entity resolution, preferences and demand forecasting."""
