"""Modelling jobs built on the backups: forecasting, scoring, recommendations and data repair."""
