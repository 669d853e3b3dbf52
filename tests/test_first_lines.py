from shelfcast.sources import files


def test_reads_first_lines_without_python_udfs(spark, tmp_path, monkeypatch, capsys):
    for name in "abc":
        (tmp_path / name).write_text(f"header {name}\n" + "row\n" * 1000)
    (tmp_path / "empty").touch()
    files.read_first_lines(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert "FileScan text" in plan and "Arrow" not in plan and "Python" not in plan

    for split_bytes in (1000, 100_000):
        monkeypatch.setitem(
            files._ONE_SPLIT_PER_PARTITION_CONFIG,
            "spark.sql.files.maxPartitionBytes",
            split_bytes,
        )
        actual = sorted(files.read_first_lines(spark, str(tmp_path)).collect())
        assert [(file[-1], line) for file, line in actual] == [
            (n, f"header {n}") for n in "abc"
        ]
