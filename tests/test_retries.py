"""The retry list is the same whatever the order of arrival, batches and restarts."""

import random

from tests.compare import same_rows
from tradeloom.streaming.retries import read_retry_queue, start_retry_queue

GOOD, EMPTY, BROKEN = '[{"period": "2015"}]', "[]", "{"
# Made-up responses: number, period, time and body.
RESPONSES = [
    (1, "2015", "2024-01-01", GOOD), (2, "2015", "2024-01-03", EMPTY), (3, "2015", "2024-01-02", BROKEN), (4, "2015", "2023-01-01", None),
    (5, "2016", "2024-01-01", EMPTY), (6, "2016", "2024-01-01", GOOD),
    (7, "2017", "2024-01-02", None), (8, "2017", "2024-01-02", BROKEN), (9, "2017", "2020-01-01", EMPTY),
    (10, "2018", "2024-01-05", GOOD), (11, "2018", "2024-01-04", BROKEN),
]


def land(spark, rows, folder):
    df = spark.createDataFrame(rows, "response_id long, period string, t string, payload string")
    df.selectExpr("response_id", "period", "'004' AS reporterCode", "CAST(t AS timestamp_ntz) AS requested_at", "payload").coalesce(1).write.mode("append").parquet(folder)


def follow(spark, root):
    start_retry_queue(spark, f"{root}/landed", root, f"{root}/checkpoint", max_files_per_trigger=1).awaitTermination()
    return [(r.period, r.reason, str(r.last_requested_at)[:10], r.failures, r.answered) for r in read_retry_queue(spark, root).collect()]


def test_list_in_any_order_and_after_restarts(spark, scratch):
    want = [("2015", "empty", "2024-01-03", 2, True), ("2017", "not_json", "2024-01-02", 3, False)]
    for seed in range(2):
        rows, root = RESPONSES[:], f"{scratch}/{seed}"
        random.Random(seed).shuffle(rows)
        land(spark, rows[:4], f"{root}/landed")
        land(spark, rows[4:7], f"{root}/landed")
        follow(spark, root)
        land(spark, rows[7:], f"{root}/landed")
        assert same_rows(want, follow(spark, root))
    land(spark, [(12, "2017", "2024-02-01", GOOD)], f"{root}/landed")
    assert same_rows(want[:1], follow(spark, root))
