"""End-to-end jobs: lake load, warehouse load and backfill, quality suite, launch export, reports."""
