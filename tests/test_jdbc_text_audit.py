import datetime as dt
import os
import uuid

import pytest

from marketsync.operators.audit import pending_syncs, run_status
from marketsync.plans.text_jobs import count_new_files, parse_people, stored_word_counts
from marketsync.plans.workspace import work_database
from marketsync.sources.text import scan_text


@pytest.fixture()
def derby_url(scratch):
    return f"jdbc:derby:{scratch}/derby_{uuid.uuid4().hex[:8]};create=true"


def test_scan_text_keeps_lines_exactly(spark, scratch):
    folder = os.path.join(scratch, f"text_{uuid.uuid4().hex[:8]}")
    os.makedirs(os.path.join(folder, "in", "s00"))
    lines = ["a b ", "", "\tx", "  ", "naïve 名字"]
    with open(os.path.join(folder, "in", "s00", "words_1.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))
    got = sorted((r["path"], r["value"]) for r in scan_text(spark, folder).collect())
    assert got == sorted(("in/s00/words_1.txt", line) for line in lines)


def test_only_new_files_are_counted(spark, scratch):
    folder = os.path.join(scratch, f"arriving_{uuid.uuid4().hex[:8]}")
    table = f"{work_database(spark, 'words')}.counts"
    os.makedirs(folder)

    def run(name=None, text="", age=0):
        if name:
            with open(f"{folder}/{name}", "w") as f:
                f.write(text)
            os.utime(f"{folder}/{name}", (1.6e9 - age, 1.6e9 - age))
        count_new_files(spark, folder, table, f"{folder}-progress")
        return {r["word"]: (r["n_first"], r["n_second"], r["count"]) for r in stored_word_counts(spark, table).collect()}

    assert run("a", "x y x\n") == {"x": (2, 0, 2), "y": (1, 0, 1)}
    assert run("b", "x z\n", age=10**8) == {"x": (2, 1, 3), "y": (1, 0, 1), "z": (0, 1, 1)}  # older than the first
    assert run() == run() and spark.table(table).select("batch").distinct().count() == 2

    # A run that stopped after it stored its counts, but before Spark noted the batch as done.
    done = max(n for n in os.listdir(f"{folder}-progress/commits") if n.isdigit())
    for name in (done, f".{done}.crc"):
        os.rename(f"{folder}-progress/commits/{name}", f"{folder}-undone{name}")
    assert run() == {"x": (2, 1, 3), "y": (1, 0, 1), "z": (0, 1, 1)}


def test_people_lines(spark):
    rows = [(1, "1 ann 30"), (2, "2 bob 40 extra"), (3, "3  cat 5"), (4, "4 dan"), (5, "x eve 3"),
            (6, "7 fay 99999999999"), (7, "8 gus 22   "), (8, ""), (9, " 9 hal 1"), (10, "+10 ida -2"),
            (11, "11\tjo 3")]
    lines = spark.createDataFrame([("people_1.txt", n, v) for n, v in rows], "path string, line_no bigint, value string")
    good, bad = parse_people(lines)
    assert sorted((r["line_no"], r["id"], r["name"], r["age"]) for r in good.collect()) == [
        (1, 1, "ann", 30), (2, 2, "bob", 40), (7, 8, "gus", 22), (10, 10, "ida", -2)]
    assert sorted(r["line_no"] for r in bad.collect()) == [3, 4, 5, 6, 8, 9, 11]
    strict, _ = parse_people(lines, strict=True)
    with pytest.raises(Exception, match="invalid line"):
        strict.collect()


# A made-up audit log: run R1 ok, run R2 with a failure, run R3 stopped, and a row logged twice.
AUDIT_ROWS = [
    (1, "R1", "sync(A)", 20240101, dt.datetime(2024, 1, 1, 22), dt.datetime(2024, 1, 1, 22, 5), 2, "", ),
    (2, "R1", "sync(B)", 20240101, dt.datetime(2024, 1, 1, 22, 6), dt.datetime(2024, 1, 1, 22, 7), 2, " OK "),
    (3, "R2", "sync(A)", 20240102, dt.datetime(2024, 1, 2, 22), dt.datetime(2024, 1, 2, 22, 1), 2, "boom"),
    (4, "R2", "sync(B)", 20240102, dt.datetime(2024, 1, 2, 22, 2), dt.datetime(2024, 1, 2, 22, 3), 2, ""),
    (5, "R2", "sync(B)", 20240102, dt.datetime(2024, 1, 2, 22, 2), dt.datetime(2024, 1, 2, 22, 3), 2, ""),
    (6, "R3", "sync(A)", 20240103, dt.datetime(2024, 1, 3, 22), None, 1, ""),
]


@pytest.fixture()
def audit(spark):
    return spark.createDataFrame(
        AUDIT_ROWS,
        "id bigint, detail_log_id string, proc_name string, stat_date int, start_time timestamp_ntz, "
        "end_time timestamp_ntz, status int, note string",
    )


def test_run_status(audit):
    got = {r["detail_log_id"]: (r["n_rows"], r["n_ok"], r["n_failed"], r["n_unfinished"], r["outcome"])
           for r in run_status(audit).collect()}
    assert got == {"R1": (2, 2, 0, 0, "ok"), "R2": (2, 1, 1, 0, "failed"), "R3": (1, 0, 0, 1, "stopped")}


def test_pending_syncs(audit):
    got = sorted(tuple(r) for r in pending_syncs(audit, ["A", "B", "C"]).collect())
    assert got == [
        (20240101, "C", None, None),
        (20240102, "A", 2, "boom"),
        (20240102, "C", None, None),
        (20240103, "A", 1, ""),
        (20240103, "B", None, None),
        (20240103, "C", None, None),
    ]


def test_scan_text_paths_with_spaces_and_plus(spark, scratch):
    folder = os.path.join(scratch, f"text dir {uuid.uuid4().hex[:6]}")
    os.makedirs(os.path.join(folder, "a b"))
    with open(os.path.join(folder, "a b", "x+y 100%.txt"), "w", encoding="utf-8") as f:
        f.write("line\n")
    assert [tuple(r) for r in scan_text(spark, folder).collect()] == [("a b/x+y 100%.txt", "line")]
