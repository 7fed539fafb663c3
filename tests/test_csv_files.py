"""CSV files by header name; the files are made up for these tests."""

from tidewater.sources.csv_files import read_by_header


def test_columns_are_found_by_name(spark, tmp_path):
    files = {"s=007/a.csv": 'Time,"Temp, C",Note\n1, 2.5 ,"a ""b"", c"\n2,,"two\nlines"\n',
             "s=x y/b.csv": 'Other,Note,Time,"Temp, C"\n9,n,3,4\n', "s=z/c.csv": "Time,Note\n5,lost\n",
             "s=wide/d.csv": "," * 90 + 'Note,Time,"Temp, C"\n' + "," * 90 + "w,6,7\n"}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(text)
    rows, rejected = read_by_header(spark, f"file://{tmp_path}", {"Temp, C": "temp", "Time": "time", "Note": "note"}, "s")
    found = sorted((r.s, r.time, r.temp, r.note) for r in rows.orderBy("s", "row_no").collect())
    assert found == [("007", "1", " 2.5 ", 'a "b", c'), ("007", "2", None, "two\nlines"), ("wide", "6", "7", "w"),
                     ("x y", "3", "4", "n")]
    bad = rejected.collect()
    assert len(bad) == 1 and bad[0].missing == "Temp, C" and bad[0].file.endswith("c.csv")
