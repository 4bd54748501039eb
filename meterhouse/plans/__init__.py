"""DataFrame plans for the warehouse layers, along with warehouse storage and load jobs."""
