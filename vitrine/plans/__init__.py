"""Composed dashboard reports and the jobs that persist them."""
