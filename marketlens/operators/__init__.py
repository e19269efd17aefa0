"""Staging, warehouse modelling and data-quality checks as DataFrame operators."""
