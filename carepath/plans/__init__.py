"""Feed loads, models, facts, the warehouse that composes them, and runnable jobs."""
