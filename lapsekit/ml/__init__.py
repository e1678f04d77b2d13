"""Statistics and model stages over the modelling table."""
