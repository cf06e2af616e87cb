"""CSV exchange files give back what was written."""

from fieldforce.sources.files import read_csv, write_csv


def test_blanks_empty_strings_and_nulls_survive(spark, tmp_path):
    rows = [(1, " lead"), (2, "trail "), (3, ""), (4, None), (5, 'a "b", c\nd'), (6, " ")]
    written = spark.createDataFrame(rows, "id long, name string")
    write_csv(written, str(tmp_path / "out"))
    read = read_csv(spark, str(tmp_path / "out"), written.schema)
    assert sorted(map(tuple, read.collect())) == rows
