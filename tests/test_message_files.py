"""Import of message files, with awkward and deliberately broken records made up for these tests."""

import pytest
from pyspark.errors import AnalysisException

from chatlens.schema import CHAT_LOG
from chatlens.sources.message_files import import_messages
from chatlens.sources.tables import MissingColumnError

HEADER = "datetime,seq,fan_id,model_name,fan_message,chatter_message,price,revenue,purchased,extra"
TIME = "2026-03-02 00:00:00.000001"


def _file(path, *lines):
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_awkward_texts_and_bad_records(spark, tmp_path):
    csv = _file(
        tmp_path / "a.csv",
        HEADER,
        f'{TIME},2,fan,lune," a, ""b"" \\ \n c ","",1.10,,1,x',
        f"{TIME},4,fan,lune,,é🙂,0.5,2,0,",
        f"{TIME},6,fan,lune,a,b,12.345,2,0,",
        "yesterday,8,fan,lune,a,b,1,2,0,",
        f"{TIME},ten,fan,lune,a,b,1,2,0,",
        "only,three,fields",
    )
    record = '{"seq": %s, "fan_id": "7", "model_name": null, "datetime": "%s", "fan_message": %s, "price": %s, "purchased": 1}'
    json = _file(
        tmp_path / "b.jsonl",
        record % (1, TIME, '" line\\nbreak\\u00a0"', 9.99),
        record % (3, TIME, '""', '"free"'),
        '{"seq": 5, "fan_id": "cut',
        '{"seq": 7, "chatter_message": "ok", "revenue": 3}',
    )
    found = import_messages(spark, [csv], [json], str(tmp_path / "out"))
    assert found.schema == CHAT_LOG
    rows = {r.seq: r for r in found.collect()}
    assert sorted(rows) == [1, 2, 4, 7]
    assert (rows[2].fan_message, rows[2].chatter_message, rows[2].revenue) == (' a, "b" \\ \n c ', "", None)
    assert (rows[4].fan_message, rows[4].chatter_message, str(rows[4].price)) == (None, "é🙂", "0.50")
    assert (rows[1].fan_message, rows[1].datetime.microsecond, str(rows[1].price)) == (" line\nbreak\xa0", 1, "9.99")
    assert (rows[7].chatter_message, rows[7].fan_id) == ("ok", None)
    reasons = sorted(r.reason for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect())
    assert reasons == [
        "datetime is no timestamp_ntz: yesterday",
        "price is no decimal(18,2): 12.345",
        "price is no decimal(18,2): free",
        "seq is no bigint: ten",
        "unreadable record",
        "unreadable record",
    ]


def test_missing_files_and_columns_are_named(spark, tmp_path):
    with pytest.raises(AnalysisException, match="nowhere.csv"):
        import_messages(spark, [str(tmp_path / "nowhere.csv")], [], str(tmp_path / "a"))
    short = _file(tmp_path / "short.csv", HEADER.replace("revenue,", ""), f"{TIME},2,fan,lune,a,b,1,1,x")
    with pytest.raises(MissingColumnError, match="short.csv lacks .*revenue"):
        import_messages(spark, [short], [], str(tmp_path / "b"))
    with pytest.raises(MissingColumnError, match="short.jsonl lacks .*price"):
        import_messages(spark, [], [_file(tmp_path / "short.jsonl", '{"seq": 1, "fan_id": "7"}')], str(tmp_path / "c"))
    empty = import_messages(spark, [_file(tmp_path / "e.csv", HEADER)], [_file(tmp_path / "e.jsonl")], str(tmp_path / "d"))
    assert empty.collect() == []
