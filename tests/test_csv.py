from starmart.sources import csv


def test_files_hold_a_limited_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    rows = [(i, "two\nlines, \"quoted\"") for i in range(35)]
    df = spark.createDataFrame(rows, "a int, b string")
    path = csv.csv_sink(df.coalesce(1), str(tmp_path / "out.csv"))
    assert len(list((tmp_path / "out.csv").glob("*.csv"))) == 4
    assert sorted(map(tuple, csv.csv_scan(spark, path, df.schema).collect())) == rows
