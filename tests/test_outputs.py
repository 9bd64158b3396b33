import os

import pytest

from cardstream.plans import landing, outputs
from cardstream.session import new_run_dir
from cardstream.sources.landed import read_landed_csv


def test_validate_and_publish_writes_both_sides(spark, odd):
    run = new_run_dir(spark, "validate_test")
    outputs.validate_and_publish(spark, odd, f"{run}/quarantine", topic_path=f"{run}/topic")
    q = spark.read.parquet(f"{run}/quarantine")
    t = spark.read.parquet(f"{run}/topic")
    total = landing.lines(spark, odd).count()
    assert q.count() + t.count() == total
    assert q.join(t, ["src_file", "line_no"]).count() == 0


@pytest.mark.parametrize("written, computed", [
    (outputs.backfilled_transactions, landing.enrich_csv_backfill),
    (outputs.quarantined_lines, landing.validate_csv_rows),
])
def test_written_tables_hold_what_the_jobs_compute(spark, odd, written, computed):
    got, want = written(spark, odd), computed(spark, odd)
    assert got.columns == want.columns
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_published_lines_are_all_landed_lines(spark, odd):
    keys = ["src_file", "line_no"]
    got, lines = outputs.published_lines(spark, odd), landing.lines(spark, odd)
    assert got.count() == lines.count()
    assert lines.join(got, keys, "left_anti").isEmpty()


def test_landed_csv_reader_numbers_lines_and_keeps_empty_cells(spark, tmp_path):
    # Made-up landed file: a header, a row with empty cells and a quoted comma.
    text = ("User,Card,Year,Month,Day,Time,Amount,Use Chip,Merchant Name,Merchant City,"
            "Merchant State,Zip,MCC,Errors?,Is Fraud?\n"
            "7,0,2024,1,2,10:00,$5.00,Swipe Transaction,123,ONLINE,,,5411,,No\n"
            '8,1,2024,1,2,10:05,"$1,234.56",Chip Transaction,456,Town,CA,90210,5812,'
            '"Bad PIN,Bad CVV",No\n')
    path = os.path.join(tmp_path, "batch_0.csv")
    with open(path, "w") as f:
        f.write(text)
    rows = read_landed_csv(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [2, 3]
    assert rows[0]["merchant_state"] == "" and rows[0]["zip"] == ""
    assert rows[1]["amount"] == "$1,234.56" and rows[1]["errors"] == "Bad PIN,Bad CVV"


def test_csv_folder_stream_publishes_each_line_once(spark, tmp_path):
    from cardstream.streaming import producer
    # Made-up landed files: two files of three lines each.
    header = ("User,Card,Year,Month,Day,Time,Amount,Use Chip,Merchant Name,Merchant City,"
              "Merchant State,Zip,MCC,Errors?,Is Fraud?\n")
    landing = os.path.join(tmp_path, "landing")
    os.makedirs(landing)
    for i in range(2):
        with open(os.path.join(landing, f"f{i}.csv"), "w") as f:
            f.write(header)
            for j in range(3):
                f.write(f"{i},{j},2024,1,2,10:0{j},$5.00,Swipe Transaction,1,Town,CA,1,5411,,No\n")
    run = new_run_dir(spark, "csv_stream_test")
    for _ in range(2):  # the second run finds nothing new to send
        producer.start_publish(producer.landed_csv_stream(spark, landing), f"{run}/topic",
                               f"{run}/ck", available_now=True).awaitTermination()
    rows = spark.read.parquet(f"{run}/topic").collect()
    assert sorted((r["src_file"].rsplit("/", 1)[1], r["line_no"], r["record_id"]) for r in rows) == [
        (f"f{i}.csv", j + 2, j) for i in range(2) for j in range(3)]
