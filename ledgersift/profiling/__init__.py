"""Exploratory reports on the cleaned tables: distributions, class balance and activity."""
