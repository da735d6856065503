"""Tweets: profiling, text features, sentiment models and their evaluation."""
