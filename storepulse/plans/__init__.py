"""End-to-end pipelines: bronze landing, silver build, gold KPIs, refresh and backfill."""
