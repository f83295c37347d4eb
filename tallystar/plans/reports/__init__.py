"""Reporting jobs that compute metrics from the star schema and deliveries for analysts and dashboards."""
