"""CSV folders: columns by name, quoting, missing columns and strict dates (all rows made up for the test)."""

import gzip

import pytest
from pyspark.sql import DataFrameReader

from opinari.operators import ingest
from opinari.plans import jobs
from opinari.sources.csv_files import read_market_csv, read_review_csv
from opinari.sources.tables import MARKET_COLUMNS, REVIEW_REQUIRED_COLUMNS


def write(path, columns, rows):
    quote = lambda v: '"' + v.replace('"', '""') + '"' if any(c in v for c in ',"\n') else v
    lines = [",".join(columns)] + [",".join(quote(r.get(c, "")) for c in columns) for r in rows]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


def review(key, text):
    return dict(review_id=key, product_name="Lamp", brand="Acme", category="Home", rating="4", price="9.5",
                review_title="", review_text=text, review_date="2025-03-01", received_at="2025-03-02T01:02:03Z")


def test_reviews_by_column_name(spark, tmp_path):
    texts = {"a": 'says "fine", twice', "b": "two\nlines \\ end ", "c": "null"}
    columns = [*REVIEW_REQUIRED_COLUMNS, "received_at"]
    write(tmp_path / "one.csv", columns, [review("a", texts["a"]), review("d", "")])
    write(tmp_path / "two.csv", columns[::-1], [review("b", texts["b"]), review("c", texts["c"]), review("c", texts["c"])])
    raw = read_review_csv(spark, str(tmp_path))
    assert sorted((r.review_id, r.review_text) for r in raw.collect() if r.review_text) == sorted(
        [*texts.items(), ("c", texts["c"])])
    clean = ingest.clean_reviews(raw).collect()
    assert sorted(r.review_id for r in clean) == ["a", "b", "c", "c"]
    assert {(r.rating, r.price, str(r.review_date)) for r in clean} == {(4.0, 9.5, "2025-03-01")}


def test_any_file_without_a_required_column_fails(spark, tmp_path):
    write(tmp_path / "one.csv", REVIEW_REQUIRED_COLUMNS, [review("a", "good")])
    write(tmp_path / "two.csv", [c for c in REVIEW_REQUIRED_COLUMNS if c != "brand"], [review("b", "good")])
    with pytest.raises(ValueError, match="brand"):
        read_review_csv(spark, str(tmp_path))


def test_headers_come_from_first_lines_only(spark, tmp_path, monkeypatch):
    write(tmp_path / "one.csv", REVIEW_REQUIRED_COLUMNS, [review("a", "good")] * 2)
    write(tmp_path / "two.txt", REVIEW_REQUIRED_COLUMNS[::-1], [review("b", "two\nlines"), review("", "no id")])
    (tmp_path / "50% [é] +.csv.gz").write_bytes(gzip.compress(b"\xef\xbb\xbf" + (tmp_path / "two.txt").read_bytes()))
    (tmp_path / "empty.csv").touch()
    monkeypatch.setattr(DataFrameReader, "text", lambda *a, **k: pytest.fail("all lines were read to find the headers"))
    rows = read_review_csv(spark, str(tmp_path)).collect()
    assert sorted((str(r.review_id), r.review_text, r.price) for r in rows) == sorted(
        [("a", "good", "9.5")] * 2 + [("b", "two\nlines", "9.5"), ("None", "no id", "9.5")] * 2)


def test_snapshot_dates_are_strict(spark, tmp_path):
    row = dict(snapshot_date="2026-02-28", asin="0012", current_price="3.25", review_count="7")
    write(tmp_path / "one.csv", MARKET_COLUMNS, [row, row | {"snapshot_date": ""}])
    rows = read_market_csv(spark, str(tmp_path)).collect()
    assert sorted((str(r.snapshot_date), r.asin, r.current_price, r.review_count, r.brand) for r in rows) == [
        ("2026-02-28", "0012", 3.25, 7, None), ("None", "0012", 3.25, 7, None)]
    for wrong in ("2026-02-30", "soon"):
        write(tmp_path / "two.csv", MARKET_COLUMNS, [row | {"snapshot_date": wrong}])
        with pytest.raises(Exception, match="Invalid snapshot_date"):
            read_market_csv(spark, str(tmp_path)).collect()


def test_dumps_keep_their_own_headers_and_row_numbers(spark, tmp_path):
    # Made-up dumps: one names its reviews, one does not; the same text in both stays twice.
    folder = tmp_path / "dumps"
    folder.mkdir()
    text = "The same long text in both files"
    (folder / "a.csv").write_text(f'﻿"id", name ,reviews.rating,Text\nL1,"Kettle, red",5,{text}\nL2,"Kettle, red",2,{text}\n', encoding="utf-8")
    (folder / "b.csv").write_text(f'Score,Text,ProductName\nnone,"two\nlines of a dropped review",Mixer\n3,{text},\n1,short,Mixer\n2.0,{text},coffee\n')
    rows = {r.review_id: r for r in jobs.dump_csv_load(spark, str(folder), str(tmp_path / "out")).collect()}
    assert set(rows) == {"L1", "KAG00002", "KAG00004"}
    assert (rows["L1"].product_name, rows["KAG00002"].product_name, rows["KAG00004"].category) == ("Kettle, red", "Unknown Product", "Coffee Maker")
    (folder / "c.csv").write_text("Score,Summary\n1,x\n")
    with pytest.raises(ValueError, match=r"product.*text.*Columns found: \['Score', 'Summary'\]"):
        jobs.dump_csv_load(spark, str(folder), str(tmp_path / "out2"))
    assert not (tmp_path / "out2").exists()
