"""Month-wise storage: what a load leaves alone, and what a reader sees when a load stops."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from fixtures import DAILY_HEADERS, HISTORY_HEADERS, feed_frame, rows
from tillroll.plans import curation, daily
from tillroll.schemas import SALES
from tillroll.sources.months import MonthTable


def sales(spark, *lines):
    """(id, time) as otherwise empty sales rows."""
    return spark.createDataFrame([(i, None, None, None, None, None, None, t, None, None, None, None) for i, t in lines], SALES)


JAN, FEB, MAR = (dt.datetime(2022, m, 5, 10) for m in (1, 2, 3))


@pytest.fixture
def table(spark):
    return MonthTable(spark, tempfile.mkdtemp(prefix="months-") + "/sales", SALES)


def test_only_the_given_months_are_replaced(spark, table):
    assert table.version() is None and table.read().count() == 0
    table.publish(sales(spark, (1, JAN), (2, FEB), (3, None)))
    before = table.months()
    assert sorted(before) == ["2022-01", "2022-02", "undated"]
    assert table.publish(sales(spark, (4, FEB), (5, MAR)), {"2022-02", "2022-03"}) == 2
    after = table.months()
    assert all(after[m] == before[m] for m in ("2022-01", "undated")) and after["2022-02"] != before["2022-02"]
    assert rows(table.read(), "sale_id") == [(1,), (3,), (4,), (5,)]
    assert rows(table.read({"2022-02"}), "sale_id") == [(4,)]
    table.publish(sales(spark), {"2022-02"})
    assert rows(table.read(), "sale_id") == [(1,), (3,), (5,)]


def test_a_stopped_write_changes_nothing_for_readers(spark, table, monkeypatch):
    table.publish(sales(spark, (1, JAN)))

    def stop(*_):
        raise OSError("made up: the machine went away before the months file was written")

    monkeypatch.setattr(table, "_name", stop)
    with pytest.raises(OSError):
        table.publish(sales(spark, (2, JAN)))
    assert rows(table.read(), "sale_id") == [(1,)] and table.version() == 1


def test_rows_outside_the_months_are_refused(spark, table):
    table.publish(sales(spark, (1, JAN)))
    with pytest.raises(ValueError):
        table.publish(sales(spark, (2, FEB)), {"2022-01"})
    assert rows(table.read(), "sale_id") == [(1,)]


def test_replaced_folders_of_this_run_expire(spark, table):
    table.publish(sales(spark, (1, JAN), (2, FEB)))
    old = table.months()
    table.publish(sales(spark, (3, JAN)), {"2022-01"})
    assert table.expire() == 1
    assert not os.path.exists(f"{table.path}/{old['2022-01']}") and os.path.exists(f"{table.path}/{old['2022-02']}")
    assert rows(table.read(), "sale_id") == [(2,), (3,)]
    # Another object made none of the folders, so it deletes none.
    table.publish(sales(spark, (4, JAN)), {"2022-01"})
    assert MonthTable(spark, table.path, SALES).expire() == 0


def test_a_load_leaves_other_months_untouched(spark):
    def load(store, lines, run_date):
        feeds = {"data_csv": feed_frame(spark, lines, DAILY_HEADERS, "a.csv"), "online_retail_ii": feed_frame(spark, [], HISTORY_HEADERS, "b.csv")}
        staged = curation.stage_curated(curation.curate_feeds(feeds), os.path.join(store.root, f"_staging_{run_date}"))
        daily.load_warehouse(store, staged, run_date)

    line = lambda no, day: (no, "X1", "mug", "1", f"{day} 10:00", "5.00", "501", "UK")
    store = daily.SeededWarehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    load(store, [line("1", "3/3/2020"), line("2", "4/4/2020")], dt.date(2022, 1, 1))
    load(store, [line("3", "5/5/2022")], dt.date(2022, 6, 1))
    before = store.facts["sales"].months()
    ids = dict(rows(store.read("sales"), "invoice_no", "sale_id"))
    # A rerun of the second run: its row of May goes, one of June comes, and a key of April is overwritten.
    load(store, [line("4", "6/6/2022"), line("2", "4/4/2020")], dt.date(2022, 6, 1))
    after = store.facts["sales"].months()
    assert sorted(before) == ["2020-03", "2020-04", "2022-05"] and sorted(after) == ["2020-03", "2020-04", "2022-06"]
    assert after["2020-03"] == before["2020-03"] and after["2020-04"] != before["2020-04"]
    found = rows(store.read("sales"), "invoice_no", "sale_id", "process_date")
    assert [(no, day.year, day.month) for no, _, day in found] == [("1", 2022, 1), ("2", 2022, 6), ("4", 2022, 6)]
    assert [i for _, i, _ in found][:2] == [ids["1"], ids["2"]] and found[2][1] > max(ids.values())
