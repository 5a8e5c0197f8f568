import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("marketsync-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def weekday_calendar(spark, start="2021-05-31", end="2021-06-11", holidays=()):
    """A calendar of every day in [start, end]; weekends and ``holidays`` map to the previous open day."""
    import datetime as dt

    d0 = dt.date.fromisoformat(start)
    d1 = dt.date.fromisoformat(end)
    rows, last_open = [], None
    day = d0
    closed = {dt.date.fromisoformat(h) for h in holidays}
    while day <= d1:
        as_int = int(day.strftime("%Y%m%d"))
        if day.weekday() < 5 and day not in closed:
            last_open = as_int
        rows.append((as_int, last_open if last_open is not None else as_int))
        day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "zrr int, jyr int")


def plan_text(df) -> str:
    """The formatted physical plan of ``df``, as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
