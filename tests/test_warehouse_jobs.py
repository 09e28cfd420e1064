"""Round trips of the table maintenance jobs on small tables built here: each
test writes below its own fresh folder and reads the result back."""

import glob

import pytest

from salesight.plans import maintenance


def rows(df):
    return [tuple(r) for r in df.collect()]


# Account rows and tokens below are made up for the tests.
ACCOUNT_ROWS = [("admin", "a" * 32, True), ("bob", "b" * 32, False), ("bob", "c" * 32, False),
                ("Bob ", "d" * 32, False), (None, "e" * 32, False)]


def landing(spark):
    # Landed file lines made up for the test, including a header and dirt.
    lines = [
        ("in/a/sales.csv", 1, "Store,Dept,Date,Weekly_Sales,IsHoliday"),
        ("in/a/sales.csv", 2, "1,2,05/02/2021,10.5,TRUE"),
        ("in/a/sales.csv", 3, ""),
        ("in/a/sales.csv", 4, "1,8.9,\"05/02/2021\",NA,yes,extra"),
        ("in/a/features.csv", 1, "1,05/02/2021,40,3.1,NA,NA,NA,NA,NA,211.1,\\N,false\r"),
        ("in/a/stores.csv", 1, "1,Supercenter,151315"),
        ("in/a/stores.csv", 2, "2,a,"),
        ("in/a/notes.txt", 1, "ignored"),
    ]
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(lines)],
                                 "line_id bigint, file string, line_no int, line string")


def test_adhoc_select_refuses_other_statements(spark):
    for statement in ("DROP TABLE x", "WITH a AS (SELECT 1) INSERT INTO t SELECT * FROM a",
                      "SELECT 1; DROP TABLE x", "INSERT INTO t VALUES (1)",
                      "SELECT reflect('java.lang.Math', 'abs', -1)",
                      "SELECT (SELECT java_method('java.lang.Math', 'abs', -1))",
                      "WITH a AS (SELECT reflect('java.lang.Math', 'abs', -1) AS x) SELECT x FROM a",
                      "SELECT TRANSFORM(1) USING 'cat' AS (x)"):
        with pytest.raises(ValueError):
            maintenance.adhoc_select(spark, statement)
    assert rows(maintenance.adhoc_select(spark, "select :v + 1 as x", {"v": 41})) == [(42,)]
    assert rows(maintenance.adhoc_select(spark, "-- a comment\nselect 'a;b' as x;")) == [("a;b",)]
    assert rows(maintenance.adhoc_select(spark, "with a as (select 1 as x) select x from a")) == [(1,)]
