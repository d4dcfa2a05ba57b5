"""The command line lists every job of the library."""

from __future__ import annotations

import importlib

from storepulse import jobs


def test_cli_offers_every_job():
    cli = importlib.import_module("storepulse.__main__")
    names = set(cli.available_jobs())
    assert {"refresh_all_layers", "daily_sales_by_region", "stream_silver_upsert",
            "store_kmeans_segments", "registry_firmware_drift"} <= names
    assert all(callable(getattr(jobs, n)) for n in names)
    assert "preview_rows" not in names
