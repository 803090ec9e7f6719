"""The command line runs the daily chain, a gold refresh and a report."""

from __future__ import annotations

import os

from changeflow.__main__ import main
from changeflow.schemas import BRONZE_COLUMNS
from changeflow.sources.tables import Warehouse
from tests.fixtures import EDGE_LINES
from tests.xlsx import write_xlsx


def test_cli_commands(spark, sf0001, tmp_path):
    books = tmp_path / "books"
    books.mkdir()
    write_xlsx(str(books / "a.xlsx"), {"Sheet1": [list(BRONZE_COLUMNS)] + [list(r) for r in EDGE_LINES]})
    assert main(["daily", "--workbooks", str(books), "--root", str(tmp_path / "lake")]) == 0
    assert Warehouse(spark, str(tmp_path / "lake" / "gold")).table("leaderboard").count() == 4

    feed = os.path.join(sf0001, "silver_feed.parquet")
    assert main(["gold", "--silver-feed", feed, "--root", str(tmp_path / "gold"), "--until-version", "3"]) == 0
    assert main(["gold", "--silver-feed", feed, "--root", str(tmp_path / "gold")]) == 0
    assert Warehouse(spark, str(tmp_path / "gold")).cursor() == 12

    out = str(tmp_path / "revenue")
    assert main(["report", "invoice_revenue", "--data", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
