import csv
from pathlib import Path

import pytest
from shelfcast.plans.forecasts import write_submission


def test_writes_validation_block_first(spark, odd_dir, workspace, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = (
        write_submission(spark, odd_dir, workspace.folder)
        .filter("model = 'mean'")
        .collect()
    )
    written_rows = []
    for path in sorted(
        Path(workspace.path("submissions")).glob("model=mean/origin=*/*.csv")
    ):
        header, *records = csv.reader(path.read_text("utf-8").splitlines())
        assert header == ["id", *(f"F{step}" for step in range(1, 29))]
        for series_id, *cells in records:
            written_rows.append(
                (series_id, *(float(cell) if cell else None for cell in cells))
            )
    sorted_rows = sorted(rows, key=lambda row: (row.block == "evaluation", row.id))
    assert written_rows == [row[3:] for row in sorted_rows]
    rejected_df = workspace.read("rejected_ids").filter("model = 'mean'")
    assert sorted(rejected_df.select("id", "predictions").collect()) == [
        ("Zest_TX_1_validation", 19),
        ('pan, 12" größe _TX_1_validation', 27),
    ]
