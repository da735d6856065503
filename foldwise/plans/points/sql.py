"""DuckDB reference SQL for independently verifying the logistic scoring results."""

LOGISTIC_SCORE = """
SELECT id, 1 / (1 + exp(-(-0.6723 + 2.0394 * x))) AS p, (p >= 0.5)::INT AS predicted,
    CASE WHEN y IN (0, 1) THEN -(y * ln(p + 1e-12) + (1 - y) * ln(1 - p + 1e-12)) END AS loss
FROM logit_points
"""
