"""Fare, tip and demand models. Trips are aggregated into weighted rows before fitting."""
