"""Transformations from landed tables to staged views, current versions, facts and reports."""
