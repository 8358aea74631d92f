from __future__ import annotations

from tradeyard.operators.clean import clean_trade_records
from tradeyard.schema import RECORD_FIELDS


def test_filters_on_the_date_do_not_parse_the_raw_fields_again(spark, capsys):
    records = spark.range(3).selectExpr(*[f"CAST(id AS string) AS {f}" for f in RECORD_FIELDS])
    clean_trade_records(records).filter("year = 2025 AND month = 5").explain(extended=True)
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    conditions = [line for line in optimized.splitlines() if "Filter" in line]
    assert not any("dealYear" in line for line in conditions), conditions
