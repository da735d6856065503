"""Single-feature binary classification of labelled points."""
