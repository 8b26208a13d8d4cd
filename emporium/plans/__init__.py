"""Logical plans: warehouse tables, marts, reports, analyses and jobs."""
