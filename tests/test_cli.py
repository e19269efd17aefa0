"""The command line runs a refresh and a publish in the current session."""

import uuid

from marketlens.__main__ import main
from marketlens.plans import pipeline


def test_refresh_then_publish(spark, sf001, tmp_path):
    root = str(tmp_path / f"root-{uuid.uuid4().hex}")
    assert main(["refresh", "--exports", sf001, "--root", root]) == 0
    assert main(["publish", "--root", root, "--customer-state", "SP", "--format", "csv"]) == 0
    wh = pipeline.stored_warehouse(spark, root)
    assert wh.fact_orders.count() > 0
