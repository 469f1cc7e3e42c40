"""Reading CSV uploads: encodings per file, headers, and line numbers across splits."""

from __future__ import annotations

import csv

from bomwise.sources.csv_upload import file_forms, read_uploads
from bomwise.sources.sinks import export_csv, read_csv_export


def _write(path, text, encoding):
    path.write_bytes(text.encode(encoding))
    return str(path)


def test_utf8_with_mark_and_cp949_files_decode(spark, tmp_path):
    # Small upload files written for the test: one UTF-8 with a byte-order mark, one in CP949.
    utf8 = _write(tmp_path / "a.csv", "\ufeff PN ,PART_NAME\nP1,엔진 마운트\nP2,똠 브래킷\n", "utf-8")
    korean = _write(tmp_path / "b.csv", "PN,PART_NAME\nP3,똠 와셔\nP4,호스\n", "cp949")
    assert file_forms(spark, [utf8, korean]) == {f"file:{utf8}": ("UTF-8", False), f"file:{korean}": ("MS949", False)}
    rows = {(r.file_name, r.line_no): (r.PN, r.PART_NAME) for r in read_uploads(spark, [utf8, korean]).collect()}
    assert rows == {("a.csv", 1): ("P1", "엔진 마운트"), ("a.csv", 2): ("P2", "똠 브래킷"),
                    ("b.csv", 1): ("P3", "똠 와셔"), ("b.csv", 2): ("P4", "호스")}


def test_line_numbers_follow_the_file_across_splits(spark, tmp_path):
    lines = "\n".join(["KEY,QTY"] + [f"K{i:05d},{i}" for i in range(1, 3001)]) + "\n"
    path = _write(tmp_path / "big.csv", lines, "utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_uploads(spark, [path]).select("line_no", "KEY", "QTY").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r.line_no, r.KEY) for r in got) == [(i, f"K{i:05d}") for i in range(1, 3001)]


def test_records_with_line_breaks_count_once(spark, tmp_path):
    path = _write(tmp_path / "notes.csv", 'KEY,NOTE\nA,"two\nlines, ""quoted"""\nB,plain\nC,"\n"\nD,\n', "utf-8")
    assert file_forms(spark, [path]) == {f"file:{path}": ("UTF-8", True)}
    found = {r.line_no: (r.KEY, r.NOTE) for r in read_uploads(spark, [path]).collect()}
    assert found == {1: ("A", 'two\nlines, "quoted"'), 2: ("B", "plain"), 3: ("C", "\n"), 4: ("D", None)}


def test_cells_survive_export(spark, tmp_path):
    # Made-up cells with everything that CSV treats in a special way.
    cells = ['M12 "special", bolt', "two\nlines", "dos\r\nlines", '"', ' outer\t', "nan", "back\\slash", '\\"', "ends \\", "#note", "", None, "똠, \"호스\""]
    rows = [(k, cell) for k, cell in enumerate(cells)]
    path = export_csv(spark.createDataFrame(rows, "k int, cell string").coalesce(1), str(tmp_path / "out.csv"))
    wanted = [(str(k), cell or None) for k, cell in rows]
    assert sorted(map(tuple, read_csv_export(spark, path).collect()), key=lambda r: int(r[0])) == wanted
    assert [(r.K, r.CELL) for r in sorted(read_uploads(spark, [path]).collect(), key=lambda r: r.line_no)] == wanted
    (part,) = (tmp_path / "out.csv").glob("part-*.csv")
    with part.open(encoding="utf-8", newline="") as file:
        assert [(k, cell or None) for k, cell in list(csv.reader(file))[1:]] == wanted


def test_parts_of_one_upload_are_numbered_through(spark, tmp_path):
    # A made-up upload in three parts, of which only the last shows that it is CP949.
    rows = [(i, f"K{i:02d}", "똠 호스" if i == 30 else "bolt") for i in range(1, 31)]
    lines = spark.createDataFrame(rows, "n int, KEY string, NAME string").repartitionByRange(3, "n").sortWithinPartitions("n")
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    lines.write.option("header", True).option("encoding", "MS949").csv(str(tmp_path / "large.csv"))
    assert len(list((tmp_path / "large.csv").glob("part-*.csv"))) == 3
    found = read_uploads(spark, [str(tmp_path / "large.csv")]).collect()
    assert sorted((r.line_no, r.KEY, r.NAME) for r in found) == rows and {r.file_name for r in found} == {"large.csv"}
