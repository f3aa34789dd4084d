"""Model calls through a caller-supplied function: replies stored once, failures kept apart."""

from __future__ import annotations

import json

from ledgerlens.plans import runs
from ledgerlens.sources.inference import run_model


def make_stub_model():
    """A made-up model for the test: answers prompts about sales metrics, fails on the others.

    Built inside a function so that it is shipped to the Python workers by value.
    """
    def stub_model(prompt: str) -> str:
        data = prompt.split("DATA:\n", 1)[1] if "DATA:\n" in prompt else None
        metric = json.loads(data)["anomaly"]["metric_name"] if data else prompt
        if "sales" not in metric:
            raise TimeoutError("made-up timeout for the test")
        reply = {"tr_explanation": "satış açıklaması", "en_explanation": "sales note"}
        return "```json\n" + json.dumps(reply) + "\n```"

    return stub_model


def test_run_model_keeps_failures_as_errors(spark):
    prompts = spark.createDataFrame([(1, "net_sales went up"), (2, "payroll went up")],
                                    "anomaly_id bigint, prompt string")
    out = {r.anomaly_id: (r.reply, r.error) for r in run_model(prompts, make_stub_model(), ["anomaly_id"], 2).collect()}
    assert out[1][0].startswith("```json") and out[1][1] is None
    assert out[2][0] is None and "TimeoutError" in out[2][1]


def test_highlight_run_with_a_model(spark, data_root):
    base = f"{data_root}/sf0.001"
    anomalies = spark.read.parquet(f"{base}/anomalies.parquet")
    stored = spark.read.parquet(f"{base}/anomaly_highlights.parquet")
    backlog = anomalies.join(stored.select("anomaly_id"), "anomaly_id", "left_anti")
    out = runs.highlight_generation_run(spark, base, model=make_stub_model(), concurrency=2)
    new = out.join(stored.select("anomaly_id", "language"), ["anomaly_id", "language"], "left_anti").collect()
    sales = {r.anomaly_id for r in backlog.filter("metric_name like '%sales%'").collect()}
    assert {r.anomaly_id for r in new} == sales
    assert {r.text for r in new} <= {"satış açıklaması", "sales note"}
    assert out.count() == stored.count() + 2 * len(sales)
