"""Models trained with Spark ML on the sales history: return risk, customer segments,
product recommendations and weekly demand forecasts."""
