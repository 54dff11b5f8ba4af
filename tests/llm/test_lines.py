"""Shared lines go from all documents but the last, whatever the lines and documents."""

import os
from collections import defaultdict

import duckdb
import pytest

from tests.compare import same_rows
from tradeloom.llm import jobs, lines
from tradeloom.llm.jobs_sql import STATEMENTS

NOTICE, MENU = "All rights reserved by nobody.", "  Home | News | Sport | Contact\t"


def plain(rows):
    """What each made-up row keeps, worked out line by line."""
    holders = defaultdict(list)
    for i, (doc_id, text) in enumerate(rows):
        for key in {x.strip(" \t\n\x0b\x0c\r").lower() for x in (text or "").split("\n")}:
            holders[key].append((doc_id is not None, doc_id or 0, i))
    shared = {k: max(h)[:2] for k, h in holders.items() if len(k) >= 20 and len(h) >= 3}
    out = []
    for doc_id, text in rows:
        me = (doc_id is not None, doc_id or 0)
        out.append((doc_id, "\n".join(x for x in (text or "").split("\n") if shared.get(x.strip(" \t\n\x0b\x0c\r").lower(), me) == me)))
    return out


def test_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(lines, "FREQUENT", 6)
    rows = [(i, f"Text number {i} is its own.\n{NOTICE}\n\n{NOTICE.upper()}" + f"\n{MENU}" * (i % 2)) for i in range(9)]
    rows += [(20, None), (21, ""), (22, NOTICE), (23, f"{MENU}\nshort\nshort"), (24, "short\n\n"), (None, NOTICE), (8, rows[8][1])]
    rows += [(30 + i, "A line that only three documents hold.\r\nend") for i in range(3)]
    rows += [(40, "Repeated in a single document.\n" * 5)]
    docs = spark.createDataFrame([(*r, "clash", i) for i, r in enumerate(rows)], "doc_id long, text string, line string, places int")
    found = lines.deduplicate(docs)
    assert found.columns == docs.columns
    assert same_rows(plain(rows), found.select("doc_id", "text").collect())
    assert lines.deduplicate(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_job_matches_statement(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    expected = con.execute(STATEMENTS["drop_shared_lines"]).fetchall()
    assert same_rows(expected, jobs.drop_shared_lines(spark, folder).collect())
