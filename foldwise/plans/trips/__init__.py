"""Taxi trips: profiling, features, duration models and their evaluation."""
