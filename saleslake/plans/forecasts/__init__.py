"""Forecasts of item demand, customer activity, sales and quoted value."""
