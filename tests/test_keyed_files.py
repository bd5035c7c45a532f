"""Per-reservoir CSV folders: writing, listing, reading back, missing ids."""

import os
import tempfile

from tests.compare import assert_same
from tidemark.plans import exports
from tidemark.sources import keyed_files

SCHEMA = "fid long, t long, v double, note string"


def test_write_list_read_and_missing(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="tidemark-csv-"), "out")
    rows = [(1, 30, 1.5, "a"), (1, 10, None, "b"), (2, 5, 2.0, None), (12345678, 1, 3.0, "z")]
    df = spark.createDataFrame(rows, SCHEMA)
    keyed_files.write_per_id_csv(df, folder, "fid", ["t", "v", "note"], ["t"])
    # Empty files made up for the test: zero bytes, a lone newline, a header only.
    for fid, body in ((4, ""), (5, "\n"), (6, "t,v,note\n")):
        with open(os.path.join(folder, keyed_files.id_file_name(fid)), "w") as fh:
            fh.write(body)
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not an id file\n")

    names = sorted(os.listdir(folder))
    assert "0000001.csv" in names and "12345678.csv" in names
    with open(os.path.join(folder, "0000001.csv")) as fh:
        assert fh.read().splitlines() == ["t,v,note", "10,,b", "30,1.5,a"]

    # The zero-byte file is not listed; the newline-only and header-only ones are.
    listed = {r.fid: r.length for r in keyed_files.list_id_files(spark, folder).collect()}
    assert set(listed) == {1, 2, 5, 6, 12345678} and listed[5] == 1

    back = keyed_files.read_per_id_csv(spark, folder, "fid", df.schema)
    assert_same(back.select(*df.columns).toPandas(), df.toPandas())

    catalogue = spark.createDataFrame([(i,) for i in (1, 2, 4, 5, 6, 7)], "fid long")
    missing = {r.missing for r in exports.missing_from_folder(spark, catalogue, folder).collect()}
    assert missing == {4, 7}


def test_only_the_files_of_wanted_ids_are_opened(spark, tmp_path):
    rows = spark.createDataFrame([(fid, fid * 2.5) for fid in range(40)], "fid long, area double")
    folder = str(tmp_path / "series")
    keyed_files.write_per_id_csv(rows, folder, "fid", ["area"], ["area"])
    some = keyed_files.read_per_id_csv(spark, folder, "fid", rows.schema, ids=[3, 17, 99, 5])
    assert sorted(os.path.basename(path) for path in some.inputFiles()) == ["0000003.csv", "0000005.csv", "0000017.csv"]
    assert sorted(map(tuple, some.collect())) == [(3, 7.5), (5, 12.5), (17, 42.5)]
    assert keyed_files.read_per_id_csv(spark, folder, "fid", rows.schema, ids=[99]).collect() == []


def test_text_with_commas_quotes_and_line_ends_round_trips(spark, tmp_path):
    # Mission names made up for this test.
    rows = [(1, 1, "L8,x", 0.5), (1, 2, 'a "b", c', None), (1, 3, "S2", 2.0), (1, 4, None, 3.0), (1, 5, '"', 4.0), (1, 6, "two\nlines", 5.0), (1, 7, "\n", 6.0)]
    df = spark.createDataFrame(rows, "fid long, n int, mission string, area double")
    keyed_files.write_per_id_csv(df, str(tmp_path / "out"), "fid", ["mission", "n", "area"], ["n"])
    back = keyed_files.read_per_id_csv(spark, str(tmp_path / "out"), "fid", df.schema)
    assert sorted(map(tuple, back.select(df.columns).collect()), key=lambda r: r[1]) == rows


def test_files_are_read_by_their_own_headers_and_no_wider(spark, tmp_path, capsys):
    # Files made up for the test; in the second, a text has a line that looks like a header.
    (tmp_path / "0000001.csv").write_text("note,v\na,1.5\n")
    (tmp_path / "0000002.csv").write_text('v,extra,note\n2.5,x,"two\nnote,v\nlines"\n')
    (tmp_path / "0000003.csv").write_text("v\n3.5\n")
    back = keyed_files.read_per_id_csv(spark, str(tmp_path), "fid", spark.createDataFrame([], "fid long, v double, note string").schema)
    back.explain()
    assert "_c2" in (plan := capsys.readouterr().out) and "_c3" not in plan
    assert sorted(map(tuple, back.collect())) == [(1, 1.5, "a"), (2, 2.5, "two\nnote,v\nlines"), (3, 3.5, None)]
