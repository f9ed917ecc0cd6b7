import os

from ledgerline.sources.files import read_delimited_inferred
from ledgerline.sources.text import read_export_folder, read_export_root, read_lines


def _write(path, name, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_every_part_file_is_read(spark, tmp_path):
    root = str(tmp_path / "export")
    # made-up export: one table over five part files and a marker file
    for i in range(5):
        _write(f"{root}/departments", f"part-0000{i}", f"{i}|Dept {i}\n")
    _write(f"{root}/departments", "_SUCCESS", "")
    _write(f"{root}/categories", "part-00000", "1|2|Soccer\n\n")
    df = read_export_root(spark, root, ["departments", "categories"])
    got = sorted(tuple(r) for r in df.collect())
    assert got == sorted(
        [("departments", f"part-0000{i}", f"{i}|Dept {i}") for i in range(5)]
        + [("categories", "part-00000", "1|2|Soccer"), ("categories", "part-00000", "")]
    )
    assert read_export_folder(spark, root, "departments").count() == 5


def test_lines_keep_blanks_and_tabs(spark, tmp_path):
    _write(str(tmp_path / "log"), "part-0", "a b\n\n\tx  \n")
    assert [r.value for r in read_lines(spark, str(tmp_path / "log")).collect()] == ["a b", "", "\tx  "]


def test_inferred_types(spark, tmp_path):
    _write(str(tmp_path / "p"), "part-0", '301|1|"Ball" XL|45.86\n302||Bat|110.11\n')
    _write(str(tmp_path / "q"), "part-0", "301|1\nx61|2\n")
    df = read_delimited_inferred(spark, str(tmp_path / "p"), names=["id", "cat", "name", "price"])
    assert [f.dataType.simpleString() for f in df.schema] == ["int", "int", "string", "double"]
    assert sorted(tuple(r) for r in df.collect()) == [(301, 1, '"Ball" XL', 45.86), (302, None, "Bat", 110.11)]
    assert read_delimited_inferred(spark, str(tmp_path / "q")).schema[0].dataType.simpleString() == "string"


def test_reports_run_on_export_folders(spark, tmp_path):
    from ledgerline.plans import landing
    from ledgerline.tables import EXPORT_SCHEMAS

    root = str(tmp_path / "export")
    # made-up export folders, one department and its chain, with a blank line and a bad line
    _write(f"{root}/departments", "part-00000", "2|Fitness\n")
    _write(f"{root}/categories", "part-00000", "1|2|Soccer\n")
    _write(f"{root}/products", "part-00000", "101|1|Ball|10.00\n")
    _write(f"{root}/orders", "part-00000", "1|2014-02-22|7|COMPLETE\n")
    _write(f"{root}/order_items", "part-00000", "1|1|101|2|20.00|10.00\n\n")
    _write(f"{root}/order_items", "part-00001", "2|1|999|1|x|5.00\n")
    lines = read_export_root(spark, root, list(EXPORT_SCHEMAS))
    summary = {r.folder: (r.lines, r.blank_lines, r.good_lines, r.bad_lines)
               for r in landing.landing_validation_summary(lines).collect()}
    assert summary["order_items"] == (3, 1, 1, 1)
    revenue = [tuple(r) for r in landing.department_revenue_from_text(spark, lines).collect()]
    assert [(d, str(v)) for d, v in revenue] == [(None, "None"), (2, "20.0")]


def test_inferred_columns_survive_a_short_first_line(spark, tmp_path):
    _write(str(tmp_path / "p"), "part-0", "301|1\n302|2|Bat|110.11\n\n303|3| Net |7|extra\n")
    df = read_delimited_inferred(spark, str(tmp_path / "p"))
    assert [f.dataType.simpleString() for f in df.schema] == ["int", "int", "string", "double", "string"]
    rows = {tuple(r) for r in df.collect()}
    assert (302, 2, "Bat", 110.11, None) in rows and (303, 3, " Net ", 7.0, "extra") in rows
    assert (None,) * 5 in rows and len(rows) == 4
