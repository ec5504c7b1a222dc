import pytest

from tests.conftest import data_dir
from weft.plans import logs
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_report_scan_reads_only_needed_columns(spark, capsys):
    logs.log_status_counts(spark, data_dir("sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan


def test_day_filter_prunes_the_stored_clean_log(spark, capsys):
    done = logs.ingest(logs._raw(spark, data_dir("sf0.001")), f"{spark.conf.get('spark.checkpoint.dir')}/prune-check")
    logs.log_hourly_traffic_on(logs.read_clean(spark, done.path)).explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(valid" in plan and "day" in plan.split("PartitionFilters:")[1].split("\n")[0]
