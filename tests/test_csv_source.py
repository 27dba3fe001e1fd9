"""Reading feeds as delivered CSV files (made-up rows written for the test)."""

from __future__ import annotations

import os
import tempfile

from tillroll.operators.cleaning import clean_lines
from tillroll.plans import curation
from tillroll.sources.feeds import DAILY_FEED, HISTORY_FEED, read_feed_csv, scan_feed

DAILY_CSV = (
    'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country,Extra\n'
    '536365,00123,"CAF\xc9 MUG, LARGE",6,1/12/2010 8:26,2.55,17850,United Kingdom,x\n'
    '536366,\t85123a ,"SAY ""HELLO"" SIGN",2,1/12/2010 8:28,1.85,NA,France,y\n'
    '536367,22633,"TWO\nLINES",NaN,1/12/2010 8:34,,,Spain,z\n'
)
# The history file lacks the Country column and names the customer column with a space.
HISTORY_CSV = (
    'Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID\n'
    '489434,85048,15CM CHRISTMAS GLASS BALL,12,2009-12-01 07:45:00,6.95,13085.0\n'
)


def write(text: str) -> str:
    d = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(d, "feed.csv")
    with open(path, "wb") as f:
        f.write(text.encode("latin-1"))
    return path


def test_daily_csv_fields(spark):
    raw = read_feed_csv(spark, write(DAILY_CSV), DAILY_FEED)
    rows = {r.invoice_no: r for r in scan_feed(raw, DAILY_FEED).collect()}
    assert rows["536365"].product_code == "00123"
    assert rows["536365"].description == "CAF\xc9 MUG, LARGE"
    assert rows["536366"].product_code == "\t85123a "
    assert rows["536366"].description == 'SAY "HELLO" SIGN'
    assert rows["536366"].customer_id is None
    assert rows["536367"].description == "TWO\nLINES"
    assert rows["536367"].quantity is None and rows["536367"].unit_price is None
    assert "Extra" not in scan_feed(raw, DAILY_FEED).columns


def test_history_csv_with_missing_column(spark):
    raw = read_feed_csv(spark, write(HISTORY_CSV), HISTORY_FEED)
    scanned = scan_feed(raw, HISTORY_FEED)
    assert "country" not in scanned.columns
    r = scanned.first()
    assert r.customer_id == "13085.0" and r.invoice_no == "489434"


def test_csv_feeds_clean_together(spark):
    feeds = {"data_csv": read_feed_csv(spark, write(DAILY_CSV), DAILY_FEED),
             "online_retail_ii": read_feed_csv(spark, write(HISTORY_CSV), HISTORY_FEED)}
    rows = {r.invoice_no: r for r in clean_lines(feeds).collect()}
    assert rows["536366"].product_code == "85123A"
    assert rows["536366"].customer_id == "UNKNOWN"
    assert str(rows["536365"].invoice_date_utc) == "2010-12-01 08:26:00"
    assert rows["489434"].country is None
    assert str(rows["489434"].invoice_date_utc) == "2009-12-01 07:45:00"


def test_files_bind_by_their_own_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    for name, text in (("a b.csv", "InvoiceNo,StockCode,Quantity\n1,111,5\n"), ("c.csv", "StockCode,InvoiceNo,Quantity,Country\n222,2,6,Spain\n")):
        with open(os.path.join(folder, name), "w", encoding="latin-1") as f:
            f.write(text)
    rows = scan_feed(read_feed_csv(spark, folder, DAILY_FEED), DAILY_FEED).collect()
    assert sorted((r.invoice_no, r.product_code, r.quantity, r.country) for r in rows) == [
        ("1", "111", "5", None), ("2", "222", "6", "Spain")]


def test_row_with_too_many_fields_is_rejected_whole(spark):
    # Made-up lines: one with an unquoted comma, one cut short, one with a quoted comma and a quoted line end.
    head = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    bad = 'C1,22633,MUG, "LARGE",6,1/12/2010 8:26,2.55,17850,Spain'
    text = f'{head}\n{bad}\n2,22633,SHORT,7\n3,22633,"A, B,\nC",8,1/12/2010 8:26,2.55,17850,Spain\n'
    raw = read_feed_csv(spark, write(text), DAILY_FEED)
    rows = {r.invoice_no: r for r in scan_feed(raw, DAILY_FEED).collect()}
    assert set(rows) == {bad, "2", "3"}
    assert rows[bad].product_code is None and rows[bad].country is None
    assert rows["2"].quantity == "7" and rows["2"].country is None
    assert rows["3"].description == "A, B,\nC" and rows["3"].country == "Spain"
    rejects = curation.curate_feeds({"data_csv": raw}).rejects.collect()
    assert bad in [r.invoice_no for r in rejects]


def test_jobs_do_not_grow_with_the_files(spark):
    def jobs(n):
        folder = tempfile.mkdtemp(prefix="csv-")
        for i in range(n):
            # Every other file has its columns in another order; one header has a line end inside quotes, one file is empty.
            head = ("InvoiceNo,StockCode,Quantity", "StockCode,InvoiceNo,Quantity")[i % 2]
            with open(os.path.join(folder, f"{i} \xe9.csv"), "w", encoding="latin-1") as f:
                f.write(f"\n{head}\n{i},{i},5\n")
        with open(os.path.join(folder, "quoted.csv"), "w", encoding="latin-1") as f:
            f.write('"InvoiceNo","No\xe9\nte",Quantity\nq,r,5\n')
        open(os.path.join(folder, "empty.csv"), "w").close()
        group = f"headers of {n}"
        spark.sparkContext.setJobGroup(group, group)
        raw = read_feed_csv(spark, folder, DAILY_FEED)
        spark.sparkContext.setJobGroup("", "")
        rows = scan_feed(raw, DAILY_FEED).collect()
        assert sorted((r.invoice_no, r.product_code, r.quantity) for r in rows) == sorted([(str(i), str(i), "5") for i in range(n)] + [("q", None, "5")], key=str)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(4) == jobs(12) > 0


def test_empty_delivery(spark):
    raw = read_feed_csv(spark, write(""), HISTORY_FEED)
    assert scan_feed(raw, HISTORY_FEED).collect() == []
