"""Number reading, options, workbooks and jobs that write, on small inputs made up for the tests."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from stockwright import schema as S
from stockwright.functions import to_number
from stockwright.operators.dedup import top_row_per_key
from stockwright.plans import pipelines as P
from stockwright.plans.history import history_base, merge_yearly
from stockwright.plans.readings import CleaningOptions
from stockwright.streaming import totals as ST

READING = ("2020/a.csv", 2020, 1, "K1", "W1", "5", "2020-Jan-05", dt.datetime(2020, 1, 5, 23))


def readings(spark, *changes):
    names = [f.name for f in S.STOCK_READINGS.fields]
    base = dict(zip(["source", "source_year", "line_no", "ItemCode", "WhsCode", "OnHand", "RecordDate", "captured_at"], READING))
    return spark.createDataFrame([tuple((base | c)[n] for n in names) for c in changes], S.STOCK_READINGS)


def test_numbers_are_plain_finite_and_zero_has_no_sign(spark):
    texts = spark.createDataFrame([("5\n",), ("1e999",), ("-0.0",), ("-7.5",)], "x string")
    got = [r[0] for r in texts.select(to_number(F.col("x"))).collect()]
    assert got[:2] == [None, None] and str(got[2]) == "0.0" and got[3] == -7.5


def test_smallest_row_by_date_or_text(spark):
    df = spark.createDataFrame([("k", dt.date(2020, 1, 2), "b"), ("k", dt.date(2020, 1, 1), "c"), ("k", None, "a")], "k string, d date, t string")
    assert top_row_per_key(df, ["k"], "d", descending=False).first().t == "c"
    assert top_row_per_key(df, ["k"], "t", descending=False).first().d is None


def test_options_that_exclude_each_other():
    for other in ({"keep_invalid": True}, {"baseline": "accepted"}):
        with pytest.raises(ValueError):
            CleaningOptions(fill_missing=True, **other)


def test_history_base_has_the_merged_quantities(spark, odd):
    yearly = spark.read.schema(S.YEARLY_HISTORY).parquet(f"{odd}/yearly_history.parquet")
    merged = merge_yearly(yearly).where("RecordDate is not null and OnHand is not null").select(*S.HISTORY_KEY, "OnHand")
    base = history_base(yearly)
    assert base.exceptAll(merged).count() == merged.exceptAll(base).count() == 0


def workbook(sheet: str) -> bytes:
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="r"><sheets><sheet name="s" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="p"><Relationship Id="r1" Target="s.xml"/></Relationships>')
        z.writestr("xl/s.xml", f"<worksheet {main}>{sheet}</worksheet>")
    return out.getvalue()


def test_quarantine_keeps_other_years(spark, scratch_dir):
    paths = f"{scratch_dir}/history", f"{scratch_dir}/rejected"
    for year in (2020, 2021):
        P.run_clean_with_quarantine(readings(spark, {"OnHand": "tbc", "source_year": year}, {"source_year": year}), *paths)
    assert sorted(r.source_year for r in spark.read.parquet(paths[1]).collect()) == [2020, 2021]


def test_snapshot_is_appended_once(spark, scratch_dir):
    levels = spark.createDataFrame([("A", "W", "5", "0", "0", "1", "Y", dt.datetime(2020, 1, 5, 23))], S.STOCK_LEVELS)
    added = [P.run_append_daily_snapshot(levels, f"{scratch_dir}/history") for _ in range(2)]
    assert added == [1, 0] and spark.read.parquet(f"{scratch_dir}/history").count() == 1


def test_totals_count_readings_whose_file_lands_late(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    days = [(20, "K2"), (21, "K2"), (5, "K1")]      # in order of landing
    for k, (day, item) in enumerate(days):
        one = readings(spark, {"ItemCode": item, "RecordDate": f"2020-Jan-{day:02d}", "captured_at": dt.datetime(2020, 1, day, 23)})
        one.coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(S.STOCK_READINGS).parquet(landing)
        ST.stream_daily_warehouse_totals(stream, f"{scratch_dir}/t", f"{scratch_dir}/c").awaitTermination()
    got = {r.RecordDate.day: r.total_onhand for r in ST.totals_table(spark, f"{scratch_dir}/t").collect()}
    assert got == {5: 5.0, 20: 5.0, 21: 5.0}
